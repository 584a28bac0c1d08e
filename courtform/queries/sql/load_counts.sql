-- Rows per raw table and day of loading.
SELECT table_name, load_datetime::DATE AS load_date, count(*) AS rows_loaded,
    count(*) FILTER (game_date < load_datetime::DATE - 1) AS late_rows,
    min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM (
    SELECT 'games' AS table_name, load_datetime, game_date FROM games
    UNION ALL
    SELECT 'player_box', load_datetime, game_date FROM player_box
)
GROUP BY 1, 2
