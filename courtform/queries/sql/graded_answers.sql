-- Each served answer with the first game of its teams in the two weeks that follow.
SELECT DISTINCT ON (matchup_id) matchup_id, model_name, predicted_spread,
    game_key, game_date, spread, abs(predicted_spread - spread) AS absolute_error,
    if(point_spread > 0, spread > 0, spread < 0) AS winner_correct
FROM answers
JOIN matchups USING (matchup_id)
LEFT JOIN (SELECT * FROM team_perspective WHERE is_home_team = 1)
    ON replace(team, '/', '\') = home_team AND replace(opponent, '/', '\') = away_team
    AND game_date BETWEEN requested_at::DATE AND requested_at::DATE + 14
WHERE status = 'ok'
ORDER BY game_date, game_key
