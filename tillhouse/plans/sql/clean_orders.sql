SELECT order_id, order_date, standard_region AS region, store_id, product, quantity, unit_price,
    source_file, ingested_at, revenue, date_trunc('month', order_date)::DATE AS month_start,
    strftime(order_date, '%Y-%m') AS order_month
FROM (
    SELECT * FROM priced_feed
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at, order_date, region, store_id, product, quantity, unit_price,
            source_file) = 1)
