-- What loading 2019-10-01 through 2021-01-24 again does to each of that range's games.
WITH all_games AS (
    SELECT * FROM games
    UNION ALL BY NAME
    SELECT * EXCLUDE (scope, box_fetch_id), TIMESTAMP '2021-03-10 06:00:00' AS load_datetime
    FROM loadable_games
    WHERE scope = 'reload'
), all_players AS (
    SELECT * FROM player_box
    UNION ALL BY NAME
    SELECT * EXCLUDE scope, TIMESTAMP '2021-03-10 06:00:00' AS load_datetime
    FROM loadable_players
    WHERE scope = 'reload'
), later AS (
    WITH games AS (FROM all_games) SELECT * EXCLUDE load_datetime FROM ({{current_games}})
), later_players AS (
    WITH player_box AS (FROM all_players) SELECT * FROM ({{current_players}})
), earlier AS (
    SELECT * EXCLUDE load_datetime FROM current_games
)
SELECT later.game_key, later.game_date,
    CASE WHEN earlier.game_key IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'changed' ELSE 'unchanged' END AS change_kind,
    earlier.home_pts AS previous_home_pts, earlier.visitor_pts AS previous_visitor_pts,
    later.home_pts, later.visitor_pts,
    (SELECT count(*) FROM later_players line WHERE line.game_key = later.game_key) AS player_rows
FROM later LEFT JOIN earlier ON earlier.game_key = later.game_key
WHERE later.game_key IN (SELECT game_key FROM loadable_games WHERE scope = 'reload')
