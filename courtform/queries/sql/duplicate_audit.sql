-- Rows against distinct keys in both raw tables.
SELECT *, row_count - distinct_keys AS surplus_rows, row_count > distinct_keys AS has_duplicates
FROM (
    SELECT 'games' AS table_name, count(*) AS row_count, count(DISTINCT game_key) AS distinct_keys,
        max(game_date) + 1 AS next_load_date
    FROM games
    UNION ALL
    SELECT 'player_box', count(*), count(DISTINCT player_stat_key), max(game_date) + 1
    FROM player_box
)
