SELECT file_path, line_no,
    CASE WHEN meant[1] ~ '^[+-]?\d+$' THEN try_cast(meant[1] AS BIGINT) END AS order_id,
    CASE WHEN meant[2] ~ '^\d{4}-\d\d-\d\d$' THEN try_cast(meant[2] AS DATE) END AS order_date,
    meant[3] AS region,
    CASE WHEN meant[4] ~ '^[+-]?\d+$' THEN try_cast(meant[4] AS BIGINT) END AS store_id,
    meant[5] AS product,
    CASE WHEN meant[6] ~ '^[+-]?\d+$' THEN try_cast(meant[6] AS INT) END AS quantity,
    CASE WHEN meant[7] ~ '^[+-]?\d+(\.\d+)?$' THEN try_cast(meant[7] AS DOUBLE) END AS unit_price,
    if(separator = ',' AND positions = range(1, 8), [], ['layout']) || [
        ['order_id', 'order_date', 'region', 'store_id', 'product', 'quantity', 'unit_price'][place]
        FOR place IN range(1, 8) IF written[place] <> meant[place]] AS repairs
FROM (
    SELECT file_path, line_no, l.separator, l.positions, written, [
        regexp_replace(trim(written[1], ' '), '^ORD-(\d+)$', '\1'),
        regexp_replace(trim(written[2], ' '), '^(\d\d)/(\d\d)/(\d{4})$',
            CASE WHEN date_order = 'DAY_FIRST' OR trim(written[2], ' ')[1:2] > '12'
                      OR trim(written[2], ' ')[1:2] = trim(written[2], ' ')[4:5] THEN '\3-\2-\1'
                 WHEN date_order = 'MONTH_FIRST' OR trim(written[2], ' ')[4:5] > '12' THEN '\3-\1-\2'
                 ELSE '\0' END),
        written[3],
        regexp_replace(trim(written[4], ' '), '^S(\d+)$', '\1'),
        written[5],
        regexp_replace(trim(written[6], ' '), '^(\d+) pcs$', '\1'),
        regexp_replace(trim(written[7], ' '), '^\$?(\d+)[.,](\d\d?)$', '\1.\2')] AS meant
    FROM csv_layouts l
    JOIN csv_dialect_detection USING (file_path)
    JOIN typed_lines t USING (file_path, line_no)
    WHERE (t.order_id IS NOT NULL AND t.order_date IS NOT NULL AND t.region IS NOT NULL
        AND t.product IS NOT NULL AND t.quantity > 0 AND t.unit_price > 0
        AND isfinite(t.unit_price)) IS NOT TRUE)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND region IS NOT NULL
  AND product IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
