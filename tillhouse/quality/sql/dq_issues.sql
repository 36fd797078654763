SELECT check_name, column_name, count(*) AS issue_count,
    if(check_name IN ('INVALID_REGION', 'UNKNOWN_PRODUCT'), 'MEDIUM', 'HIGH') AS severity
FROM (
    SELECT
        unnest(['INVALID_QUANTITY', 'INVALID_UNIT_PRICE', 'INVALID_REGION', 'DUPLICATE_ORDER_ID',
                'INVALID_DATE', 'UNKNOWN_PRODUCT', 'NON_POSITIVE_REVENUE']) AS check_name,
        unnest(['quantity', 'unit_price', 'region', 'order_id', 'order_date', 'product',
                'revenue']) AS column_name,
        unnest([invalid_quantity, invalid_unit_price, invalid_region, duplicate_order_id,
                invalid_date, unknown_product, non_positive_revenue]) AS offends
    FROM checked_records)
WHERE offends GROUP BY ALL
UNION ALL
SELECT 'NULL_VALUES', column_name, null_count, 'HIGH' FROM dq_null_counts WHERE null_count > 0
