-- The last listing of each game played from 1999-10-01 through 2021-03-10.
SELECT listed_games.*
FROM listed_games
JOIN page_months ON ends_with(page_path, path_suffix)
WHERE box_score_url <> ''
    AND game_date BETWEEN '1999-10-01' AND '2021-03-10'
    AND month_start BETWEEN '1999-10-01' AND '2021-03-10'
QUALIFY game_key IS NULL
    OR row_number() OVER (PARTITION BY game_key ORDER BY page_path DESC, row_no DESC) = 1
