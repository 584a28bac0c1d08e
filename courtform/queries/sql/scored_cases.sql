-- Status, prediction and winner for the rows of a table "cases"; see bound_values.
WITH sums AS (
    SELECT case_id, bool_or(NOT is_bound OR weight IS NULL) AS is_bad,
        bool_or(input_value IS NULL) AS is_missing,
        sum(weight * input_value ORDER BY input_no) AS total
    FROM bound_values
    GROUP BY case_id
)
SELECT cases.*,
    CASE WHEN intercept IS NULL THEN 'unknown_model'
        WHEN home IS NULL OR away IS NULL THEN 'unknown_team'
        WHEN is_bad THEN 'bad_input' WHEN is_missing THEN 'missing_value' ELSE 'ok' END AS status,
    if(status = 'ok', intercept + coalesce(total, 0), NULL) AS predicted_spread,
    round_even(round(10 * predicted_spread, 8), 0) / 10 + 0 AS point_spread,
    CASE WHEN point_spread > 0 THEN home_team WHEN status = 'ok' THEN away_team END AS winner
FROM cases
LEFT JOIN spread_models USING (model_name)
LEFT JOIN sums USING (case_id)
