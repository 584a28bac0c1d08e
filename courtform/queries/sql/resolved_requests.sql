-- The date range and status of each ingest and schedule request.
WITH parsed AS (
    SELECT *, received_at::DATE AS today, TRY_CAST(coalesce(payload, '{}') AS JSON) AS body
    FROM load_requests
    WHERE job_name IN ('ingest', 'schedule')
), ranged AS (
    SELECT request_id, job_name, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN job_name = 'ingest' THEN [
            if(json_exists(body, key),
                TRY_CAST(regexp_extract(body ->> key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE),
                [next_day, today - 1][i])
            FOR key, i IN ['StartDate', 'EndDate']]
        WHEN NOT json_exists(body, 'ScheduleDays') THEN [today, today + 14]
        WHEN json_type(body, 'ScheduleDays') LIKE '%BIGINT'
            AND abs(TRY_CAST(body ->> 'ScheduleDays' AS DOUBLE)) <= 36500
            THEN [today, today + (body ->> 'ScheduleDays')::INT]
        END AS days
    FROM parsed, (SELECT max(game_date) + 1 AS next_day FROM games)
)
SELECT request_id, job_name,
    if(list_count(days) = 2, days[1], NULL) AS start_date,
    if(list_count(days) = 2, days[2], NULL) AS end_date,
    CASE WHEN start_date IS NULL THEN 'bad_payload' WHEN end_date < start_date THEN 'reversed'
        ELSE 'ok' END AS status
FROM ranged
