-- Role runs and incoming 10-game averages of each player.
WITH played AS (
    SELECT player_stat_key, player_key, game_date, starter_flag,
        row_number() OVER history AS place,
        row_number()
            OVER (PARTITION BY player_key, starter_flag ORDER BY game_date, player_stat_key)
            AS place_among_equals,
        list(COLUMNS('^(?:seconds_played|pts|plus_minus)$'))
            OVER (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "incoming_wma_10_\0"
    FROM typed_players
    WHERE has_played AND stat_period = 'game'
    WINDOW history AS (PARTITION BY player_key ORDER BY game_date, player_stat_key)
)
SELECT player_stat_key, player_key, game_date, starter_flag,
    row_number() OVER (
        PARTITION BY player_key, starter_flag, place - place_among_equals ORDER BY place
    )::INT AS role_run,
    CASE WHEN list_count(COLUMNS('^incoming_.*')) = 10
        THEN list_sum(list_transform(COLUMNS('^incoming_.*'), lambda x, weight: x * weight)) / 55
    END AS "\0"
FROM played
