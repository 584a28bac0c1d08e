-- The latest load of each player line; on ties the greatest row.
SELECT DISTINCT ON (player_stat_key) *
FROM player_box
ORDER BY load_datetime DESC, COLUMNS(*) DESC NULLS LAST
