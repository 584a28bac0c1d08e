-- The table rows of every current page, with their cells. Expects closed tags and quoted values.
WITH current_pages AS (
    SELECT DISTINCT ON (kind, page_path) *
    FROM (
        SELECT 'schedule' AS kind, * REPLACE (regexp_replace(html, '<!--.*?-->', '', 'gs') AS html)
        FROM schedule_pages
        UNION ALL
        SELECT 'box', * REPLACE (replace(replace(html, '<!--', ''), '-->', '') AS html)
        FROM box_pages
    )
    WHERE status_code < 400
    ORDER BY fetched_at DESC, fetch_id DESC
), page_tables AS (
    SELECT DISTINCT ON (kind, page_path, table_id) *,
        regexp_extract(markup, '^[^>]* id=["'']([^"'']*)', 1) AS table_id
    FROM (
        SELECT kind, page_path, fetch_id,
            unnest(found) AS markup, generate_subscripts(found, 1) AS table_no
        FROM (
            SELECT *, regexp_extract_all(html, '(?is)<table.*?</table>') AS found FROM current_pages
        )
    )
    ORDER BY table_no
), table_rows AS (
    SELECT * EXCLUDE (markup, found),
        unnest(found) AS markup, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(markup, '(?is)<tr.*?</tr>') AS found,
            len(regexp_extract_all(regexp_extract(markup, '(?is)^.*?<tbody'), '(?i)<tr')) AS above,
            len(regexp_extract_all(regexp_extract(markup, '(?is)<tbody.*</tbody'), '(?i)<tr'))
                AS body
        FROM page_tables
        WHERE table_id NOT LIKE '%-advanced'
    )
), raw_cells AS (
    SELECT * EXCLUDE (markup, found),
        unnest(found) AS cell, generate_subscripts(found, 1) AS cell_no
    FROM (
        SELECT *, regexp_extract_all(markup, '(?is)<t[dh][ >].*?</t[dh]>') AS found FROM table_rows
    )
), cells AS (
    SELECT *, string_split(regexp_replace(cell, '<[^>]*>', '', 'g'), '&') AS pieces FROM raw_cells
)
SELECT kind, page_path, fetch_id, table_id, place,
    CASE WHEN place - above BETWEEN 1 AND body THEN (place - above)::INT END AS body_row,
    list({
        tag: lower(cell[2:3]),
        stat: regexp_extract(cell, '^[^>]* data-stat=["'']([^"'']*)', 1),
        sort_key: regexp_extract_all(cell, '^[^>]* csk=["'']([^"'']*)', 1)[1],
        player_key: regexp_extract_all(cell, '^[^>]* data-append-csv=["'']([^"'']*)', 1)[1],
        link: regexp_extract_all(cell, '(?i)<a [^>]*href=["'']([^"'']*)', 1)[1],
        is_bold: regexp_matches(cell, '(?i)<strong'),
        text: array_to_string(list_transform(pieces, lambda piece, i: if(i = 1, piece, coalesce(
            coalesce(
                MAP {'amp': '&', 'quot': '"', 'lt': '<', 'gt': '>'}[split_part(piece, ';', 1)],
                chr(TRY_CAST('0' || regexp_extract_all(piece, '^#(\w+);', 1)[1] AS INT))
            ) || piece[position(';' IN piece) + 1:],
            '&' || piece))), '')
    } ORDER BY cell_no) AS cells
FROM cells
GROUP BY kind, page_path, fetch_id, table_id, place, above, body
