-- The numbers of the training set in long form, nulls included.
SELECT *
FROM (
    SELECT game_key, COLUMNS(* EXCLUDE (game_key, game_key_team, game_key_opponent, team, opponent,
        game_date, previous_game_date))::DOUBLE
    FROM training_set
)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE game_key)))
