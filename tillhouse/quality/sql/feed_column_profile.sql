SELECT column_name, coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(copies) FILTER (value IS NOT NULL) AS top_count
FROM field_names LEFT JOIN field_values USING (column_name) GROUP BY column_name
