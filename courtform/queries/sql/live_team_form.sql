-- Each team's final streak and averages from results alone.
WITH newest_first AS (
    SELECT team, count(*) AS games_played, max(game_date) AS last_game_date,
        list(COLUMNS('^(?:is_win|pace|.*off_rtg)$')
            ORDER BY game_date DESC, game_key DESC, is_home_team DESC)
    FROM team_perspective
    GROUP BY team
)
SELECT team, games_played, last_game_date,
    ((2 * is_win[1] - 1) * coalesce(list_position(is_win, 1 - is_win[1]) - 1, games_played))::INT
        AS streak_counter_is_win,
    CASE WHEN list_count(COLUMNS('pace|.*off_rtg')[:20]) = 20
        THEN list_sum(list_transform(
            COLUMNS('pace|.*off_rtg')[:20], lambda x, i: x * (21 - i))) / 210
    END AS "wma_20_\0"
FROM newest_first
