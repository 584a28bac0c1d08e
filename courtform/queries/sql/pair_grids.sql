-- Games per cell of a ten-by-ten grid, for each two of a team's own variables.
WITH binned AS (
    SELECT game_key, name, min(value) OVER variable AS low, max(value) OVER variable AS high,
        if(high = low, 1, least(10, 1 + floor(10 * (value - low) / (high - low) + 1e-9)))::INT
            AS bin
    FROM plotted_values
    WHERE name NOT LIKE '%opponent%' AND value IS NOT NULL
        AND game_key IN (SELECT game_key FROM training_set WHERE spread <= 20)
    WINDOW variable AS (PARTITION BY name)
)
SELECT x.name AS x_name, y.name AS y_name, x.bin AS x_bin, y.bin AS y_bin, count(*) AS game_count
FROM binned x JOIN binned y ON x.game_key = y.game_key AND x.name < y.name
GROUP BY ALL
