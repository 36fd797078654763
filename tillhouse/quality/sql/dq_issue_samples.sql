SELECT check_name, row_number() OVER (PARTITION BY check_name ORDER BY row_no)::INT AS position,
    order_id
FROM (
    SELECT 'INVALID_QUANTITY' AS check_name, row_no, order_id
    FROM checked_records WHERE invalid_quantity
    UNION ALL SELECT 'INVALID_UNIT_PRICE', row_no, order_id
    FROM checked_records WHERE invalid_unit_price
    UNION ALL SELECT 'DUPLICATE_ORDER_ID', min(row_no), order_id
    FROM checked_records WHERE duplicate_order_id GROUP BY order_id)
QUALIFY position <= 3
