-- How many training games share each game's spread.
SELECT game_key, spread, count(*) OVER (PARTITION BY spread) AS spread_count,
    spread_count > 5 AS is_kept
FROM training_set
