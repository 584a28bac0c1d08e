-- Each scored game from both sides.
SELECT *, (spread > 0)::INT AS is_win
FROM (
    SELECT game_key, 1 AS is_home_team, home_team_name AS team, game_date,
        visitor_team_name AS opponent, season, home_spread AS spread,
        COLUMNS('h_ff_(pace|efg_pct|tov_pct|ft_rate|off_rtg)') AS "\1",
        COLUMNS('a_ff_(efg_pct|tov_pct|ft_rate|off_rtg)') AS "opponent_\1"
    FROM typed_games
    UNION ALL
    SELECT game_key, 0, visitor_team_name, game_date, home_team_name, season, -home_spread,
        COLUMNS('a_ff_(pace|efg_pct|tov_pct|ft_rate|off_rtg)'),
        COLUMNS('h_ff_(efg_pct|tov_pct|ft_rate|off_rtg)')
    FROM typed_games
)
WHERE spread IS NOT NULL
