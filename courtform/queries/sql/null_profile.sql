-- Present, null and empty values of each raw column.
SELECT table_name, column_name, data_type,
    sum(if(value IS NULL, 0, copies))::BIGINT AS non_null_rows,
    sum(if(value IS NULL, copies, 0))::BIGINT AS null_rows,
    sum(if(value = '', copies, 0))::BIGINT AS empty_rows
FROM raw_value_counts
GROUP BY ALL
