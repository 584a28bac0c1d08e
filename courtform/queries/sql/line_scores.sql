-- Both sides' first six period scores.
WITH sides AS (
    SELECT page_path, h_or_a, s[1] AS g1, s[2] AS g2, s[3] AS g3, s[4] AS g4, s[5] AS g5, s[6] AS g6
    FROM (
        SELECT *, [if(c.is_bold, NULL, nullif(c.text, '')) FOR c IN data_cells] AS s
        FROM side_rows
        WHERE table_id = 'line_score'
    )
)
SELECT page_path,
    max(COLUMNS('^g.')) FILTER (h_or_a = 'a') AS "a_\0_score",
    max(COLUMNS('^g.')) FILTER (h_or_a = 'h') AS "h_\0_score"
FROM sides
GROUP BY page_path
