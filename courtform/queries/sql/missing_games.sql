-- Finished games that no load has stored.
SELECT game_key, game_date, box_score_url,
    coalesce(game_date <= (SELECT max(game_date) FROM games), false) AS needs_explicit_range,
    box_score_url IN (SELECT page_path FROM box_pages WHERE status_code < 400) AS has_page
FROM judged_games ANTI JOIN games USING (game_key)
WHERE scope = 'all' AND game_key IS NOT NULL
