-- Each valid ingest request, split at month ends.
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY month_start)::INT AS chunk_no,
    greatest(month_start, start_date) AS chunk_start,
    least(last_day(month_start), end_date) AS chunk_end
FROM requested_months
WHERE job_name = 'ingest'
