-- Page rows with their first header cell and first data cell of each name, as maps.
SELECT * EXCLUDE (headers, data),
    map_from_entries([(c.stat, c) FOR c, i IN headers
        IF list_position([h.stat FOR h IN headers], c.stat) = i]) AS th,
    map_from_entries([(c.stat, c) FOR c, i IN data
        IF list_position([d.stat FOR d IN data], c.stat) = i]) AS td,
    data AS data_cells
FROM (
    SELECT * EXCLUDE cells,
        [c FOR c IN cells IF c.tag = 'th'] AS headers, [c FOR c IN cells IF c.tag = 'td'] AS data
    FROM page_rows
)
