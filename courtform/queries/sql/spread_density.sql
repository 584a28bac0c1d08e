-- A Gaussian density of each season's training spreads at a hundred points.
WITH seasons AS (
    SELECT season, stddev_samp(spread) * pow(count(*), -0.2) AS h,
        min(spread) - 2 * h AS low, max(spread) + 2 * h AS high
    FROM training_set
    GROUP BY season
    HAVING min(spread) < max(spread)
), points AS (
    SELECT season, h, point_no::INT AS point_no,
        low + (high - low) * (point_no - 1) / 99 AS spread_point
    FROM seasons, range(1, 101) steps (point_no)
)
SELECT season, point_no, spread_point,
    avg(exp(-pow((spread_point - spread) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN training_set USING (season)
GROUP BY ALL
