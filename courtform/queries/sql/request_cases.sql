-- Prediction requests with both teams' documents.
WITH documents AS (SELECT team_doc_id, to_json(team_docs) AS form FROM team_docs)
SELECT matchups.*, matchup_id AS case_id, 'away' AS averages_from, h.form AS home, a.form AS away
FROM matchups
LEFT JOIN documents h ON h.team_doc_id = home_team
LEFT JOIN documents a ON a.team_doc_id = away_team
