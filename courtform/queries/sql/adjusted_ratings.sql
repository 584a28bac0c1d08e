-- Ten half-steps from zero towards the mean of spread plus the opponent's rating.
WITH RECURSIVE steps AS (
    SELECT 0 AS step, season, team, count(*) AS games_played, avg(spread) AS mean_spread,
        0::DOUBLE AS rating
    FROM team_perspective
    GROUP BY season, team
    UNION ALL
    SELECT own.step + 1, own.season, own.team, own.games_played, own.mean_spread,
        own.rating / 2 + avg(game.spread + other.rating) / 2
    FROM steps own
    JOIN team_perspective game ON game.season = own.season AND game.team = own.team
    JOIN steps other ON other.season = own.season AND other.team = game.opponent
    WHERE own.step < 10
    GROUP BY own.step, own.season, own.team, own.games_played, own.mean_spread, own.rating
)
SELECT * EXCLUDE step FROM steps WHERE step = 10
