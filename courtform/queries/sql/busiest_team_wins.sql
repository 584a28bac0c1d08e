-- Season 2019's wins by up to 20 points of the team with the most games in it.
SELECT *
FROM team_game_metrics
WHERE season = 2019 AND spread BETWEEN 1 AND 20 AND team = (
    SELECT team FROM team_game_metrics WHERE season = 2019
    GROUP BY team ORDER BY count(*) DESC, team LIMIT 1
)
