-- Every model input, with the column that it means today and the side that supplies it.
WITH terms AS (
    SELECT model_name, intercept, generate_subscripts(inputs, 1)::INT AS input_no,
        unnest(inputs, recursive := true)
    FROM spread_models
), bound AS (
    SELECT *,
        CASE WHEN input_name = 'opponent_incoming_is_win_streak'
                THEN 'incoming_is_win_streak_opponent'
            WHEN starts_with(input_name, 'incoming_wma_')
                THEN replace(input_name, 'opponnent', 'opponent')
            ELSE input_name END AS name,
        CASE WHEN name = 'is_home_team' THEN 'constant'
            WHEN name = 'rest_days_difference' THEN 'both'
            WHEN name = 'incoming_is_win_streak' THEN 'home'
            WHEN name = 'incoming_is_win_streak_opponent' OR regexp_full_match(name,
                'incoming_wma_20_(pace|(opponent_)?(efg_pct|tov_pct|ft_rate|off_rtg'
                || '|starter_minutes_played_proportion|bench_plus_minus))') THEN 'away'
            ELSE 'none' END AS bound_to
    FROM terms
)
SELECT *, bool_and(bound_to <> 'none' AND weight IS NOT NULL) OVER (PARTITION BY model_name)
    AS model_usable
FROM bound
