-- The feature table, marking the rows that the earlier one lacked.
SELECT model_game.*, earlier.team IS NULL AS is_new
FROM model_game
LEFT JOIN earlier_model_game earlier USING (game_key, is_home_team)
