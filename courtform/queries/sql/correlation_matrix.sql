-- The correlations as a square table.
SELECT name AS column_name,
    nullif(corr(value, COLUMNS(
        '^(?:spread|incoming_is_win_streak|rest_days_difference|incoming_wma_.*)$')), 'NaN'::DOUBLE)
FROM plotted_values JOIN training_set USING (game_key)
GROUP BY name
