-- Summary statistics of each numeric training column.
SELECT name AS column_name, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM training_values
GROUP BY name
