-- The months that each valid request touches.
SELECT *
FROM resolved_requests
JOIN page_months ON month_start BETWEEN date_trunc('month', start_date) AND end_date
WHERE status = 'ok'
