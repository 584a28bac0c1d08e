-- The schedule pages that each valid request needs.
SELECT request_id, month_start, page_year, month_name, path_suffix, (
    SELECT count(DISTINCT page_path) FROM schedule_pages
    WHERE status_code < 400 AND ends_with(page_path, path_suffix)
) AS stored_pages
FROM requested_months
