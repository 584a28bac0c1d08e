-- Answers from the home team's averages, beside the served ones.
WITH cases AS (SELECT * REPLACE ('home' AS averages_from) FROM request_cases)
SELECT matchup_id, scored.status, scored.predicted_spread, scored.point_spread, scored.winner,
    served.point_spread AS served_point_spread, scored.winner <> served.winner AS winner_differs
FROM ({{scored_cases}}) scored
JOIN answers served USING (matchup_id)
