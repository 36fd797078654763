SELECT file_id, file_path, landed_at, line_no, line_text, fields,
    CASE WHEN fields[1] ~ '^[+-]?[0-9]+$' THEN try_cast(fields[1] AS BIGINT) END AS order_id,
    CASE WHEN fields[2] ~ '^\d{4}-\d\d-\d\d$' THEN try_cast(fields[2] AS DATE) END AS order_date,
    nullif(fields[3], '') AS region,
    CASE WHEN fields[4] ~ '^[+-]?[0-9]+$' THEN try_cast(fields[4] AS BIGINT) END AS store_id,
    nullif(fields[5], '') AS product,
    CASE WHEN fields[6] ~ '^[+-]?[0-9]+$' THEN try_cast(fields[6] AS INT) END AS quantity,
    CASE WHEN fields[7] ~ '^([+-]?\d+(\.\d+)?|NaN)$' THEN try_cast(fields[7] AS DOUBLE) END
        AS unit_price
FROM split_lines WHERE NOT is_header
