SELECT store_id, ingest_month, total_records, valid_records,
    (20000 * valid_records + total_records) // (2 * total_records) / 100 AS quality_score,
    ['duplicate_order_id', 'invalid_date', 'invalid_quantity', 'invalid_region',
     'invalid_unit_price', 'non_positive_revenue', 'unknown_product'
    ][list_position(counts, nullif(list_max(counts), 0))] AS worst_check,
    list_max(counts)::BIGINT AS worst_check_rows
FROM (
    SELECT store_id, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS ingest_month,
        count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records,
        [count_if(duplicate_order_id), count_if(invalid_date), count_if(invalid_quantity),
         count_if(invalid_region), count_if(invalid_unit_price), count_if(non_positive_revenue),
         count_if(unknown_product)] AS counts
    FROM checked_records GROUP BY ALL)
