SELECT * REPLACE (
        array_to_string([upper(word[1]) || lower(word[2:])
                         FOR word IN string_split(trim(region, ' '), ' ')], ' ') AS region),
    round(quantity * unit_price::VARCHAR::DECIMAL(28, 12), 2)::DOUBLE AS revenue
FROM (
    SELECT * FROM bronze_ingest
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingestion_timestamp, order_date, region, store_id, product, quantity, unit_price,
            ingestion_source) = 1)
