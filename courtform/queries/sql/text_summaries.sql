-- Count, distinct values and the commonest value of each raw text column.
SELECT table_name, column_name,
    coalesce(sum(copies) FILTER (value IS NOT NULL), 0)::BIGINT AS value_count,
    count(value) AS distinct_values,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM raw_value_counts
WHERE data_type = 'string'
GROUP BY table_name, column_name
