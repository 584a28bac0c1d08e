-- The team documents after a day's jobs, with each team's published games.
SELECT *, (
    SELECT count(*) FROM upcoming_games
    WHERE team_doc_id IN (replace(home_team_name, '/', '\'), replace(visitor_team_name, '/', '\'))
) AS upcoming_games
FROM (
    WITH games AS (FROM games_after_daily_load), player_box AS (FROM players_after_daily_load)
    SELECT * EXCLUDE change_kind FROM ({{upserted_team_docs}})
)
