SELECT
    unnest(['order_id', 'order_date', 'region', 'store_id', 'product', 'quantity', 'unit_price',
            'ingestion_timestamp', 'ingestion_source', 'year', 'month', 'record_status',
            'revenue']) AS column_name,
    unnest(['bigint', 'date', 'string', 'bigint', 'string', 'int', 'double', 'timestamp',
            'string', 'string', 'string', 'string', 'double']) AS data_type,
    unnest([n, n, n, with_store, n, n, n, n, n, n, n, n, n]) AS non_null_count
FROM (SELECT count(*) AS n, count(store_id) AS with_store FROM clean_orders)
