-- The documents that four successive refreshes write.
WITH all_games AS (FROM games), all_players AS (FROM player_box), snapshots AS (
    SELECT 1 AS refresh_no, * FROM (
        WITH games AS (FROM all_games WHERE load_datetime < '2021-01-19'),
            player_box AS (FROM all_players WHERE load_datetime < '2021-01-19')
        FROM ({{team_snapshot}})
    )
    UNION ALL SELECT 2, * FROM (
        WITH games AS (FROM all_games WHERE load_datetime < '2021-01-20'),
            player_box AS (FROM all_players WHERE load_datetime < '2021-01-20')
        FROM ({{team_snapshot}})
    )
    UNION ALL SELECT 3, * FROM (
        WITH games AS (FROM all_games WHERE load_datetime < '2021-01-21'),
            player_box AS (FROM all_players WHERE load_datetime < '2021-01-21')
        FROM ({{team_snapshot}})
    )
    UNION ALL SELECT 4, * FROM ({{team_snapshot}})
), versions AS (
    SELECT 0 AS refresh_no, * FROM team_docs
    UNION ALL BY NAME
    SELECT replace(team, '/', '\') AS team_doc_id, * EXCLUDE team FROM snapshots
    QUALIFY team = max(team) OVER (PARTITION BY refresh_no, team_doc_id)
), paired AS (
    SELECT *, lag(game_date) OVER history AS previous_game_date,
        lag((season, game_date, streak_counter_is_win)) OVER history AS earlier,
        list_zip(averages, lag(averages) OVER history) AS pairs
    FROM (SELECT *, [*COLUMNS('^wma_')] AS averages FROM versions)
    WINDOW history AS (PARTITION BY team_doc_id ORDER BY refresh_no)
)
SELECT * EXCLUDE (averages, earlier, pairs),
    if(earlier IS NULL, 'inserted', 'replaced') AS change_kind
FROM paired
WHERE refresh_no > 0 AND (
    earlier IS DISTINCT FROM (season, game_date, streak_counter_is_win)
    OR list_bool_or(list_transform(pairs, lambda two:
        two[1] IS DISTINCT FROM two[2] AND NOT coalesce(abs(two[1] - two[2]) <= 1e-9, false)
    ))
)
