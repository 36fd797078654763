SELECT order_id, order_date, region, store_id, product, quantity, unit_price,
    landed_at AS ingestion_timestamp, file_path AS ingestion_source,
    strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month,
    'VALID' AS record_status
FROM typed_lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND region IS NOT NULL
  AND product IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
