-- The games that each scope loads.
SELECT * EXCLUDE (page_path, row_no, reject_reason) FROM judged_games WHERE reject_reason IS NULL
