-- Records of the text export, which have no file_path, and of the raw files.
SELECT *,
    CASE WHEN quantity ~ '^ *[+-]?\d+ *$' THEN try_cast(quantity AS INT) END AS units,
    CASE WHEN unit_price ~ '^ *[+-]?\d+(\.\d+)? *$' THEN try_cast(unit_price AS DOUBLE) END
        AS price,
    quantity IS NOT NULL AND coalesce(units, 0) NOT BETWEEN 1 AND 1000 AS invalid_quantity,
    unit_price IS NOT NULL AND coalesce(price, 0) <= 0 AS invalid_unit_price,
    try_cast(order_date AS DATE) IS NULL OR order_date !~ '^ *\d{4}-\d\d-\d\d *$' AS invalid_date,
    lower(coalesce(region, '')) !~ '^[\t-\r\x{85}\pZ]*(north|south|east|west)[\t-\r\x{85}\pZ]*$'
        AS invalid_region,
    product IS NULL OR product NOT IN (SELECT product FROM product_list) AS unknown_product,
    count(*) OVER (PARTITION BY file_path, order_id) > 1 AS duplicate_order_id,
    coalesce(units * price <= 0, false) AS non_positive_revenue,
    quantity IS NOT NULL AND unit_price IS NOT NULL
        AND NOT (invalid_quantity OR invalid_unit_price OR invalid_date OR invalid_region) AS sound,
    sound AND row_no = min(row_no) OVER (PARTITION BY file_path, order_id) AS is_valid,
    7 - list_count([order_id, order_date, region, store_id, product, quantity, unit_price])
        AS null_cells
FROM (
    SELECT * FROM order_text
    UNION ALL BY NAME SELECT * RENAME (line_no AS row_no) FROM csv_read_by_header)
