-- The rows of column-oriented schedule files, with their sentences.
WITH files AS (
    SELECT file_id, TRY_CAST(TRY_CAST(file_json AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, JSON))) AS f
    FROM upcoming_files
), file_columns AS (
    SELECT file_id, unnest(map_keys(f)) AS name, unnest(map_values(f)) AS cells FROM files
), file_cells AS (
    SELECT file_id, name, unnest(map_keys(cells)) AS position, unnest(map_values(cells)) AS cell
    FROM file_columns
    WHERE name IN ('game_key', 'game_date', 'game_day', 'game_start_time',
        'visitor_team_name', 'away_abbr', 'home_team_name', 'home_abbr')
)
SELECT *, concat(
    coalesce(visitor_team_name, 'None'), ' vs. ', coalesce(home_team_name, 'None'),
    ' at ', coalesce(game_start_time, 'None'), ' on ', coalesce(game_day, 'None'),
    ', ', coalesce(game_date, 'None')) AS fixture_label
FROM (
    SELECT file_id, position::INT AS row_index, name, cell ->> '$' AS text
    FROM file_cells
    WHERE regexp_full_match(position, '0|[1-9][0-9]{0,8}')
)
PIVOT (max(text) FOR name IN ('game_key', 'game_date', 'game_day', 'game_start_time',
    'visitor_team_name', 'away_abbr', 'home_team_name', 'home_abbr'))
