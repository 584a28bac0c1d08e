-- All games of the teams that have a game outside the earlier feature table.
WITH unmodelled AS (
    SELECT * FROM current_games ANTI JOIN earlier_model_game USING (game_key)
), affected AS (
    SELECT unnest([home_team_name, visitor_team_name]) FROM unmodelled
)
SELECT game_key, (game_key IN (SELECT game_key FROM unmodelled))::INT AS needs_to_load_to_model,
    (SELECT count(mp) FROM current_players line WHERE line.game_key = game.game_key) AS player_rows
FROM current_games game
WHERE home_team_name IN (FROM affected) OR visitor_team_name IN (FROM affected)
