-- The last listing of each game, over all pages and within the scope of each default load.
WITH loads (scope, first_day, last_day) AS (
    VALUES ('daily', (SELECT max(game_date) + 1 FROM games), DATE '2021-03-09'),
        ('reload', DATE '2019-10-01', DATE '2021-01-24'),
        ('backfill', DATE '1999-10-01', DATE '2021-03-09')
), scoped AS (
    SELECT 'all' AS scope, * FROM judged_listings
    UNION ALL
    SELECT scope, judged_listings.*
    FROM judged_listings
    JOIN page_months ON path_suffix = regexp_extract(page_path, '_[0-9]+_games-[^_]*$')
    JOIN loads ON game_date BETWEEN first_day AND last_day
        AND month_start BETWEEN date_trunc('month', first_day) AND last_day
    WHERE scope <> 'backfill' OR month_start = date_trunc('month', game_date)
)
SELECT * FROM scoped
QUALIFY game_key IS NULL
    OR row_number() OVER (PARTITION BY scope, game_key ORDER BY page_path DESC, row_no DESC) = 1
