SELECT order_id, order_date, region, store_id, product, quantity, unit_price,
    ingested_at AS ingestion_timestamp, source_file AS ingestion_source,
    order_month[1:4] AS year, order_month[6:7] AS month, 'VALID' AS record_status,
    revenue::DOUBLE AS revenue
FROM clean_orders
