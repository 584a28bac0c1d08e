-- Each imported model's answer for each upcoming game.
WITH forms AS (
    SELECT team, to_json(team_snapshot) AS form FROM team_snapshot
), cases AS (
    SELECT [game_key, model_name] AS case_id, game_key, game_date::DATE AS game_date,
        home_team_name AS home_team, visitor_team_name AS away_team,
        model_name, 'home' AS averages_from, h.form AS home, a.form AS away
    FROM upcoming_games
    LEFT JOIN forms h ON h.team = home_team_name
    LEFT JOIN forms a ON a.team = visitor_team_name,
    spread_models
)
SELECT game_key, model_name, game_date, home_team AS home_team_name,
    away_team AS visitor_team_name, status, predicted_spread, point_spread, winner
FROM ({{scored_cases}})
