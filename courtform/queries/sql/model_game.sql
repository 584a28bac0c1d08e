-- The feature table.
WITH form AS (
    SELECT *
    FROM team_game_metrics
    JOIN rest_days USING (game_key, is_home_team, team, game_date)
    JOIN win_streaks USING (game_key, is_home_team, team, game_date, is_win)
    JOIN moving_averages USING (game_key, is_home_team, team, game_date)
)
SELECT own.*,
    own.game_key || if(own.is_home_team = 1, 'h', 'a') AS game_key_team,
    own.game_key || if(own.is_home_team = 1, 'a', 'h') AS game_key_opponent,
    other.incoming_rest_days AS incoming_rest_days_opponent,
    other.streak_counter_is_win AS streak_counter_is_win_opponent,
    other.incoming_is_win_streak AS incoming_is_win_streak_opponent
FROM form own
JOIN form other ON other.game_key = own.game_key AND other.is_home_team = 1 - own.is_home_team
WHERE own.incoming_wma_20_pace IS NOT NULL
