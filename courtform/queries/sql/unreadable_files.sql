-- Schedule files that are not a JSON object of objects.
SELECT file_id, written_at,
    CASE WHEN file_json IS NULL THEN 'missing' WHEN trim(file_json, ' ') = '' THEN 'empty'
        WHEN NOT json_valid(file_json) THEN 'broken_json' ELSE 'wrong_layout' END AS problem
FROM upcoming_files
WHERE TRY_CAST(TRY_CAST(file_json AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, JSON))) IS NULL
