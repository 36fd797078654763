SELECT file_path, position::INT AS position, column_name, count(value) AS value_count,
    CASE WHEN count(value) = 0 THEN 'empty'
         WHEN bool_and(value ~ '^[+-]?\d+$' AND try_cast(value AS BIGINT) IS NOT NULL)
             THEN 'integer'
         WHEN bool_and(value ~ '^([+-]?\d+(\.\d+)?|NaN)$') THEN 'decimal'
         WHEN bool_and(value ~ '^\d{4}-\d\d-\d\d$' AND try_cast(value AS DATE) IS NOT NULL)
             THEN 'date'
         ELSE 'text' END AS inferred_type
FROM (
    SELECT file_path, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name
    FROM split_lines WHERE is_header)
LEFT JOIN (
    SELECT * FROM (
        SELECT file_path, generate_subscripts(fields, 1) AS position, unnest(fields) AS value
        FROM split_lines WHERE NOT is_header)
    WHERE value <> '') USING (file_path, position)
GROUP BY ALL
