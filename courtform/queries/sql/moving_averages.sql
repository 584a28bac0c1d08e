-- Linearly weighted 20-game averages of every metric, after and before each game.
WITH recent AS (
    SELECT game_key, is_home_team, team, game_date,
        list(COLUMNS('.*(?:pace|_pct|_rate|_rtg|_proportion|_minus)$')) OVER (
            PARTITION BY team ORDER BY game_date, game_key, is_home_team ROWS 19 PRECEDING
        ) AS "wma_20_\0"
    FROM team_game_metrics
), averaged AS (
    SELECT game_key, is_home_team, team, game_date,
        CASE WHEN list_count(COLUMNS('^wma_.*')) = 20
            THEN list_sum(list_transform(COLUMNS('^wma_.*'), lambda x, weight: x * weight)) / 210
        END AS "\0"
    FROM recent
)
SELECT *,
    lag(COLUMNS('^wma_.*')) OVER (PARTITION BY team ORDER BY game_date, game_key, is_home_team)
        AS "incoming_\0"
FROM averaged
