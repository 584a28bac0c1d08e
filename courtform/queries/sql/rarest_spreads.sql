-- The thirty least frequent training spreads.
SELECT spread, count(*) AS game_count,
    row_number() OVER (ORDER BY count(*), spread)::INT AS rarity_rank
FROM training_set
GROUP BY spread
QUALIFY rarity_rank <= 30
