-- Box statistics of the training spreads.
SELECT group_kind, group_value::INT AS group_value, count(*) AS game_count,
    min(spread) AS min_value, quantile_cont(spread, 0.25) AS q1,
    quantile_cont(spread, 0.5) AS median_value, quantile_cont(spread, 0.75) AS q3,
    max(spread) AS max_value
FROM (
    SELECT spread::DOUBLE AS spread, unnest(['overall', 'season', 'month']) AS group_kind,
        unnest([0, season, month(game_date)]) AS group_value
    FROM training_set
)
GROUP BY ALL
