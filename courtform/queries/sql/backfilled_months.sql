-- What the backfill loads and rejects in each month.
SELECT date_trunc('month', game_date)::DATE AS month_start,
    count(*) FILTER (kind = 'game') AS games_loaded,
    count(*) FILTER (kind = 'player') AS player_rows_loaded,
    count(*) FILTER (kind = 'reject') AS games_rejected
FROM (
    SELECT scope, game_date, if(reject_reason IS NULL, 'game', 'reject') AS kind FROM judged_games
    UNION ALL
    SELECT scope, game_date, 'player' FROM loadable_players
)
WHERE scope = 'backfill'
GROUP BY 1
