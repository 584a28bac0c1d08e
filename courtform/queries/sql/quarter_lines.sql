-- Players' lines per quarter.
SELECT * FROM player_lines WHERE stat_period IN ('q1', 'q2', 'q3', 'q4')
