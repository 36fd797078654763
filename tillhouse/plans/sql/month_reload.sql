SELECT regexp_extract(ingestion_source, '(.*)/', 1) AS source_folder, year, month,
    count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
    sum(quantity)::BIGINT AS total_quantity
FROM bronze_ingest GROUP BY ALL
