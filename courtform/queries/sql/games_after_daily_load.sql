-- The games table once the daily load has appended to it.
SELECT * FROM games
UNION ALL BY NAME
SELECT * EXCLUDE (scope, box_fetch_id), TIMESTAMP '2021-03-10 06:00:00' AS load_datetime
FROM loadable_games
WHERE scope = 'daily'
