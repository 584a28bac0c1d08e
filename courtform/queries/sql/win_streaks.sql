-- Signed streaks, by the difference of two row numbers, which is constant within a run.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY team ORDER BY game_date, game_key, is_home_team) AS place,
        row_number() OVER (PARTITION BY team, is_win ORDER BY game_date, game_key, is_home_team)
            AS place_among_equals
    FROM team_game_metrics
), streaks AS (
    SELECT *, (2 * is_win - 1) * row_number() OVER (
        PARTITION BY team, is_win, place - place_among_equals ORDER BY place)::INT AS streak
    FROM runs
)
SELECT game_key, is_home_team, team, game_date, is_win, streak AS streak_counter_is_win,
    lag(streak, 1, 0) OVER (PARTITION BY team ORDER BY place) AS incoming_is_win_streak
FROM streaks
