-- The away and home rows of the two summary tables, on pages that have both.
SELECT *, if(place = 3, 'a', 'h') AS h_or_a
FROM named_cells
WHERE kind = 'box' AND table_id IN ('line_score', 'four_factors') AND place IN (3, 4)
QUALIFY count(*) OVER (PARTITION BY page_path, table_id) = 2
