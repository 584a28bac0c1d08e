-- Home wins by up to 20 points, numbered by the incoming offensive rating.
SELECT game_key, spread, round(incoming_wma_20_off_rtg, 6) AS feature_value,
    row_number() OVER (ORDER BY feature_value NULLS LAST, game_key) AS sort_no
FROM training_set
WHERE spread BETWEEN 1 AND 20
