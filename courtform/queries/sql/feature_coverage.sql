-- Why each team's games of a season did or did not reach the feature table.
WITH usable AS (
    SELECT game_key, is_home_team, count(*) OVER earlier AS earlier_games,
        count(pace) OVER earlier AS earlier_paces
    FROM team_game_metrics
    WINDOW earlier AS (PARTITION BY team ORDER BY game_date, game_key, is_home_team
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), sides AS (
    SELECT game_key, season, home_spread, unnest([1, 0]) AS is_home_team,
        unnest([home_team_name, visitor_team_name]) AS team
    FROM typed_games
)
SELECT season, team, count(*) AS games_total,
    count(*) FILTER (home_spread IS NULL) AS no_score,
    count(*) FILTER (home_spread IS NOT NULL AND earlier_games IS NULL) AS no_lineup,
    count(*) FILTER (earlier_games < 20) AS warm_up,
    count(*) FILTER (earlier_games = 20 AND earlier_paces < 20) AS pace_gap,
    count(*) FILTER (earlier_paces = 20) AS modelled
FROM sides LEFT JOIN usable USING (game_key, is_home_team)
GROUP BY season, team
