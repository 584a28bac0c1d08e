-- Each usable model's error on the training set, per season.
WITH sums AS (
    SELECT model_name, game_key, count(*) > count(value) AS is_skipped, sum(weight * value) AS total
    FROM model_terms JOIN training_values USING (name)
    GROUP BY model_name, game_key
), errors AS (
    SELECT model_name, season, if(is_skipped, NULL, intercept + coalesce(total, 0) - spread) AS miss
    FROM (SELECT * FROM training_set, spread_models)
    LEFT JOIN sums USING (model_name, game_key)
    WHERE model_name NOT IN (SELECT model_name FROM model_terms WHERE NOT model_usable)
)
SELECT model_name, season, count(miss) AS games_scored, count(*) - count(miss) AS games_skipped,
    avg(abs(miss)) AS mae, avg(miss) AS bias
FROM errors
GROUP BY model_name, season
