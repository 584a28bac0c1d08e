-- The finished games that cannot be loaded.
SELECT page_path, row_no, game_key, game_date, box_score_url, reject_reason
FROM judged_games
WHERE scope = 'all' AND reject_reason IS NOT NULL
