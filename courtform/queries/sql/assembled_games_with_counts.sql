-- The games that all stored pages give, with their numbers of player rows.
SELECT * EXCLUDE box_fetch_id,
    (SELECT count(*) FROM assembled_players line WHERE line.game_key = game.game_key) AS player_rows
FROM assembled_games game
