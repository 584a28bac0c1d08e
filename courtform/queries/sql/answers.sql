-- The answer to each prediction request.
WITH cases AS (FROM request_cases)
SELECT matchup_id, status, predicted_spread, point_spread, winner,
    CASE WHEN point_spread > 0 THEN away_team WHEN status = 'ok' THEN home_team END AS loser,
    printf('I predict the %s will beat the %s by %.1f points using the %s model!',
        winner, loser, abs(point_spread), model_name) AS message
FROM ({{scored_cases}})
