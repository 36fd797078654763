SELECT count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records,
    total_records - valid_records AS invalid_records,
    ((20000 * valid_records + total_records) // nullif(2 * total_records, 0) / 100)::VARCHAR || '%'
        AS data_quality_score,
    coalesce(sum(null_cells), 0)::BIGINT AS null_values,
    count(*) FILTER (invalid_quantity) AS invalid_quantity,
    count(*) FILTER (invalid_unit_price) AS invalid_price,
    count(*) FILTER (invalid_region) AS invalid_region,
    count(*) FILTER (duplicate_order_id) AS duplicate_order_ids,
    count(*) FILTER (invalid_date) AS invalid_dates,
    count(*) FILTER (unknown_product) AS unknown_products
FROM checked_records
