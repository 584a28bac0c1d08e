-- Each game's score against its players' points.
SELECT * EXCLUDE is_listed,
    CASE WHEN NOT is_listed THEN 'no_game_row'
        WHEN home_players + away_players = 0 THEN 'no_player_rows'
        WHEN least(home_players, away_players) = 0 THEN 'one_side_missing'
        WHEN home_pts IS NULL OR visitor_pts IS NULL THEN 'no_score'
        WHEN home_pts IS DISTINCT FROM home_player_pts
            OR visitor_pts IS DISTINCT FROM away_player_pts THEN 'points_differ'
        ELSE 'ok'
    END AS finding
FROM (
    SELECT game_key, home_pts, visitor_pts, season IS NOT NULL AS is_listed,
        count(*) FILTER (h_or_a = 'h') AS home_players,
        count(*) FILTER (h_or_a = 'a') AS away_players,
        (sum(pts) FILTER (h_or_a = 'h'))::BIGINT AS home_player_pts,
        (sum(pts) FILTER (h_or_a = 'a'))::BIGINT AS away_player_pts
    FROM typed_games
    FULL JOIN (SELECT * FROM typed_players WHERE stat_period = 'game') USING (game_key)
    GROUP BY ALL
)
