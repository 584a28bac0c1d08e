-- Players' lines for the whole game.
SELECT * EXCLUDE stat_period FROM player_lines WHERE stat_period = 'game'
