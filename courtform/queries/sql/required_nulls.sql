-- Nulls in the required columns of the finished listings.
SELECT column_name, rows_checked, rows_checked - filled AS null_rows, null_rows = 0 AS passed
FROM (
    SELECT count(*) AS rows_checked, count(COLUMNS('^game_key$|^game_date$|_name$|_abbr$'))
    FROM listed_games
    WHERE box_score_url <> ''
)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE rows_checked)))
