-- The spread and the inputs that charts show.
SELECT *
FROM training_values
WHERE name IN ('spread', 'incoming_is_win_streak', 'rest_days_difference')
    OR starts_with(name, 'incoming_wma_')
