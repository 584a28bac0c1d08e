-- How the schedule pages of each month are named.
SELECT *,
    '_' || page_year || '_games-' || month_name
    || if(month_start IN (DATE '2019-10-01', DATE '2020-10-01'), '-' || year(month_start), '')
    || '.html' AS path_suffix
FROM (
    SELECT month::DATE AS month_start, year(month + INTERVAL 3 MONTH)::INT AS page_year,
        lower(monthname(month)) AS month_name
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 MONTH) calendar (month)
)
