SELECT order_id, order_date, standard_region AS region, store_id, product, quantity, unit_price,
    revenue::DOUBLE AS revenue, strftime(order_date, '%Y') AS year,
    strftime(order_date, '%m') AS month, first_ingested_at, ingested_at AS updated_at
FROM (
    SELECT *, min(ingested_at) OVER (PARTITION BY order_id) AS first_ingested_at
    FROM priced_feed
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, order_date, region, store_id, product, quantity, unit_price) = 1)
