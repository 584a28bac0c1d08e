-- The value of each model input for the rows of a table "cases", which has case_id, model_name,
-- averages_from and both teams' form as JSON in home and away.
SELECT case_id, input_no, input_name, weight, bound_to <> 'none' AS is_bound,
    CASE WHEN bound_to = 'none' THEN NULL
        WHEN bound_to = 'constant' THEN 1
        WHEN bound_to = 'both' THEN (away ->> 'game_date')::DATE - (home ->> 'game_date')::DATE
        WHEN bound_to = 'home' THEN (home ->> 'streak_counter_is_win')::INT
        WHEN name = 'incoming_is_win_streak_opponent' THEN (away ->> 'streak_counter_is_win')::INT
        ELSE [x FOR x IN [(if(averages_from = 'home', home, away) ->> name[10:])::DOUBLE]
            IF isfinite(x)][1]
    END::DOUBLE AS input_value
FROM cases JOIN model_terms USING (model_name)
WHERE home IS NOT NULL AND away IS NOT NULL
