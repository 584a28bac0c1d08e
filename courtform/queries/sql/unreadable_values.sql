-- Values that are not blank as text and null once typed.
WITH raw AS (
    SELECT 'games' AS table_name, row_key, column_name, raw_text
    FROM (SELECT game_key AS row_key, COLUMNS(*)::VARCHAR FROM current_games)
    UNPIVOT (raw_text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    UNION ALL
    SELECT 'player_box', row_key, column_name, raw_text
    FROM (SELECT player_stat_key AS row_key, COLUMNS(*)::VARCHAR FROM current_players)
    UNPIVOT (raw_text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
), typed AS (
    SELECT 'games' AS table_name, row_key, column_name
    FROM (SELECT game_key AS row_key, COLUMNS(*)::VARCHAR FROM typed_games)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    UNION ALL
    SELECT 'player_box', row_key, column_name
    FROM (
        SELECT player_stat_key AS row_key, COLUMNS(* EXCLUDE mp)::VARCHAR,
            seconds_played::VARCHAR AS mp
        FROM typed_players
    )
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
)
SELECT * FROM raw ANTI JOIN typed USING (table_name, row_key, column_name)
WHERE trim(raw_text, ' ') <> ''
