-- The raw player table with empty text as null, which is all that CSV changes.
SELECT game_date, starter_flag, load_datetime,
    nullif(COLUMNS(* EXCLUDE (game_date, starter_flag, load_datetime)), '')
FROM player_box
