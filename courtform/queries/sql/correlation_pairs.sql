-- Pairwise-complete correlations of the plotted columns.
SELECT x.name AS x_name, y.name AS y_name, count(x.value + y.value) AS pair_count,
    nullif(corr(x.value, y.value), 'NaN'::DOUBLE) AS correlation
FROM plotted_values x JOIN plotted_values y USING (game_key)
GROUP BY x.name, y.name
