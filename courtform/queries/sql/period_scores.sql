-- Every period score in long form.
SELECT page_path, h_or_a, period_no, period_no > 4 AS is_overtime,
    TRY_CAST(regexp_extract(cell.text, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS points
FROM (
    SELECT page_path, h_or_a, unnest(data_cells) AS cell,
        generate_subscripts(data_cells, 1)::INT AS period_no
    FROM side_rows
    WHERE table_id = 'line_score'
)
WHERE NOT cell.is_bold
