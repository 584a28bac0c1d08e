-- How often each value, null included, occurs in each column of the raw tables.
SELECT *, count(*) AS copies, CASE column_name
    WHEN 'game_date' THEN 'date' WHEN 'load_datetime' THEN 'timestamp'
    WHEN 'starter_flag' THEN 'boolean' ELSE 'string' END AS data_type
FROM (
    SELECT 'games' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM games)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player_box', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM player_box)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name, value
