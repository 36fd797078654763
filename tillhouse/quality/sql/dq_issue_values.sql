SELECT 'INVALID_REGION' AS check_name, region AS found_value, count(*) AS row_count
FROM checked_records WHERE invalid_region GROUP BY region
UNION ALL
SELECT 'UNKNOWN_PRODUCT', product, count(*)
FROM checked_records WHERE unknown_product GROUP BY product
