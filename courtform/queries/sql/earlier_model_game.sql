-- The feature table as it was before the loads of 2021-01-18.
WITH early_games AS (SELECT * FROM games WHERE load_datetime < '2021-01-18'),
    early_players AS (SELECT * FROM player_box WHERE load_datetime < '2021-01-18')
SELECT * FROM (
    WITH games AS (FROM early_games), player_box AS (FROM early_players)
    SELECT * FROM ({{model_game}})
)
