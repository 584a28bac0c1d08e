-- The size of each date's part of the feature table.
SELECT game_date, count(*) AS row_count, count(DISTINCT game_key) AS game_count,
    count(DISTINCT team) AS team_count, count(*) FILTER (is_home_team = 1) AS home_rows
FROM model_game
GROUP BY game_date
