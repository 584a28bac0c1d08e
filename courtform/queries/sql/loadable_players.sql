-- The player rows that each scope loads; of a player listed twice, the greater.
SELECT DISTINCT ON (scope, player_stat_key) *
FROM (
    SELECT scope, game_key || '|' || player_key || '|game' AS player_stat_key, game_key, game_date,
        if(team_abbrev = home_abbr, 'h', 'a') AS h_or_a,
        line.* EXCLUDE (page_path, slot_no, starter_flag), starter_flag
    FROM loadable_games
    JOIN player_lines line ON page_path = box_score_url
    WHERE stat_period = 'game' AND team_abbrev IN (home_abbr, away_abbr)
)
ORDER BY COLUMNS(*) DESC NULLS LAST
