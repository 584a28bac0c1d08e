-- Games in ten equal bins of the home spread.
WITH extent AS (
    SELECT if(min(home_spread) = max(home_spread), 0.5, 0)::DOUBLE AS margin,
        min(home_spread) - margin AS low, max(home_spread) + margin - low AS width
    FROM typed_games
)
SELECT bin_no::INT AS bin_no, low + width * (bin_no - 1) / 10 AS bin_low,
    low + width * bin_no / 10 AS bin_high, (
        SELECT count(*) FROM typed_games
        WHERE 10 * (home_spread - low) >= width * (bin_no - 1)
            AND (10 * (home_spread - low) < width * bin_no OR bin_no = 10)
    ) AS game_count
FROM extent, range(1, 11) bins (bin_no)
WHERE low IS NOT NULL
