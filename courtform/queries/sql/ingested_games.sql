-- The de-duplicated games table after the daily load, with each game's player rows.
WITH repaired_games AS (
    WITH games AS (FROM games_after_daily_load) SELECT * FROM ({{current_games}})
), repaired_players AS (
    WITH player_box AS (FROM players_after_daily_load) SELECT * FROM ({{current_players}})
)
SELECT *,
    (SELECT count(*) FROM repaired_players line WHERE line.game_key = game.game_key) AS player_rows
FROM repaired_games game
