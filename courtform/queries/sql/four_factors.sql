-- Both sides' six rates.
WITH sides AS (
    SELECT page_path, h_or_a,
        td['pace'].text AS ff_pace, td['efg_pct'].text AS ff_efg_pct,
        td['tov_pct'].text AS ff_tov_pct, td['orb_pct'].text AS ff_orb_pct,
        td['ft_rate'].text AS ff_ft_rate, td['off_rtg'].text AS ff_off_rtg
    FROM side_rows
    WHERE table_id = 'four_factors'
)
SELECT page_path,
    max(COLUMNS('^ff_.*')) FILTER (h_or_a = 'a') AS "a_\0",
    max(COLUMNS('^ff_.*')) FILTER (h_or_a = 'h') AS "h_\0"
FROM sides
GROUP BY page_path
