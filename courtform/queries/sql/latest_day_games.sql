-- The current games of the last day that has any.
SELECT * FROM current_games QUALIFY game_date = max(game_date) OVER ()
