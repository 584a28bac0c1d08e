-- Each usable model's answer for the teams that meet in season 2021.
WITH forms AS (
    SELECT team, to_json(team_snapshot) AS form FROM team_snapshot
), cases AS (
    SELECT [h.team, a.team, model_name] AS case_id, h.team AS home_team, a.team AS away_team,
        model_name, 'home' AS averages_from, h.form AS home, a.form AS away
    FROM (SELECT DISTINCT team, opponent FROM team_perspective WHERE season = 2021) pair
    JOIN forms h ON h.team = pair.team
    JOIN forms a ON a.team = pair.opponent AND a.team <> h.team,
    spread_models
)
SELECT home_team, away_team, model_name, predicted_spread, point_spread, winner
FROM ({{scored_cases}})
WHERE status <> 'bad_input'
