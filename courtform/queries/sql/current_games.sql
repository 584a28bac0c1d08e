-- The latest load of each game; on ties the greatest row.
SELECT DISTINCT ON (game_key) *
FROM games
ORDER BY load_datetime DESC, COLUMNS(*) DESC NULLS LAST
