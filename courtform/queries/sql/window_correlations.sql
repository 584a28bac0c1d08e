-- How 10-game and 20-game incoming averages correlate with the home spread.
WITH histories AS (
    SELECT metric_name, is_home_team, spread, list(value) OVER (
        PARTITION BY metric_name, team ORDER BY game_date, game_key, is_home_team
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier
    FROM (SELECT * FROM team_game_metrics)
    UNPIVOT INCLUDE NULLS (
        value FOR metric_name IN (COLUMNS('pace|_pct|_rate|_rtg|_proportion|_minus')))
), averaged AS (
    SELECT *, CASE WHEN is_home_team = 1 AND list_count(earlier) = 20 THEN
        list_sum(list_transform(earlier[21 - window_size:], lambda x, weight: x * weight))
        / (window_size * (window_size + 1) / 2) END AS average
    FROM histories, (VALUES (10), (20)) sizes (window_size)
)
SELECT window_size, metric_name, count(average) AS game_count,
    nullif(corr(spread, average), 'NaN'::DOUBLE) AS correlation
FROM averaged
GROUP BY window_size, metric_name
