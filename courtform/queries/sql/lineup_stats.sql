-- Starter share and bench margin of each side in which a starter and a reserve played.
SELECT game_key, h_or_a,
    sum(seconds_played) FILTER (starter_flag) / nullif(sum(seconds_played), 0)
        AS starter_minutes_played_proportion,
    (sum(plus_minus) FILTER (NOT starter_flag))::BIGINT AS bench_plus_minus
FROM typed_players
WHERE has_played
GROUP BY game_key, h_or_a
HAVING count(DISTINCT starter_flag) = 2
