-- The rows that models train on as of 2021-03-10.
SELECT *,
    row_number() OVER (PARTITION BY season, team ORDER BY game_date, game_key, is_home_team)::INT
        AS season_game_number,
    incoming_rest_days - incoming_rest_days_opponent AS rest_days_difference
FROM model_game
QUALIFY season_game_number > 1 AND is_home_team = 1 AND game_date < '2021-03-03'
