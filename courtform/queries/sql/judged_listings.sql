-- Every finished listing with its box page's contents, or the reason why it cannot be loaded.
WITH player_tables AS (
    SELECT page_path, fetch_id, list(DISTINCT table_id) AS ids
    FROM page_rows
    WHERE kind = 'box'
    GROUP BY ALL
)
SELECT listing.*, scores.* EXCLUDE page_path, rates.* EXCLUDE page_path, fetch_id AS box_fetch_id,
    CASE WHEN game_key IS NULL THEN 'missing_team'
        WHEN box_score_url NOT IN (SELECT page_path FROM box_pages) THEN 'no_page'
        WHEN box_score_url NOT IN (SELECT page_path FROM box_pages WHERE status_code < 400)
            THEN 'fetch_failed'
        WHEN scores.page_path IS NULL THEN 'no_line_score'
        WHEN rates.page_path IS NULL THEN 'no_four_factors'
        WHEN NOT ids @> ['box-' || away_abbr || '-game-basic', 'box-' || home_abbr || '-game-basic']
            THEN 'no_player_table'
    END AS reject_reason
FROM listed_games listing
LEFT JOIN line_scores scores ON scores.page_path = box_score_url
LEFT JOIN four_factors rates ON rates.page_path = box_score_url
LEFT JOIN player_tables ON player_tables.page_path = box_score_url
WHERE box_score_url <> ''
