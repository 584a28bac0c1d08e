-- Each team's last row in the feature table.
SELECT DISTINCT ON (team) team, season, game_date, streak_counter_is_win, COLUMNS('^wma_')
FROM model_game
ORDER BY game_date DESC, game_key DESC, is_home_team DESC
