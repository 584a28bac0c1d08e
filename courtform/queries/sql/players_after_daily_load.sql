-- The player table once the daily load has appended to it.
SELECT * FROM player_box
UNION ALL BY NAME
SELECT * EXCLUDE scope, TIMESTAMP '2021-03-10 06:00:00' AS load_datetime
FROM loadable_players
WHERE scope = 'daily'
