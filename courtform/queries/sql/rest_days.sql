-- Days since each team's previous scored game.
SELECT game_key, is_home_team, team, game_date,
    lag(game_date) OVER history AS previous_game_date,
    coalesce(game_date - lag(game_date) OVER history, -99)::INT AS incoming_rest_days
FROM team_perspective
WINDOW history AS (PARTITION BY team ORDER BY game_date, game_key, is_home_team)
