SELECT order_id, order_date, standard_region AS region, store_id, product, quantity, unit_price,
    row_number() OVER (PARTITION BY order_id ORDER BY ingested_at)::INT AS version_no,
    ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, (order_date, standard_region, store_id, product, quantity, unit_price) AS state
    FROM (
        SELECT * FROM priced_feed
        QUALIFY row_number() OVER (
            PARTITION BY order_id, ingested_at
            ORDER BY order_date, region, store_id, product, quantity, unit_price) = 1)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY ingested_at))
