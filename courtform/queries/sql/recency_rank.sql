-- Each team's games, numbered from the newest.
SELECT *,
    row_number() OVER (PARTITION BY team ORDER BY game_date DESC, game_key DESC)::INT AS game_number
FROM (
    SELECT home_team_name AS team, game_key, game_date FROM current_games
    UNION
    SELECT visitor_team_name, game_key, game_date FROM current_games
)
