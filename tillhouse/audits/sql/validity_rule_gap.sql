SELECT order_id, coalesce(order_id IN (SELECT order_id FROM valid_feed), false) AS in_silver,
    coalesce(quantity BETWEEN 1 AND 1000 AND unit_price > 0 AND isfinite(unit_price)
        AND order_date IS NOT NULL
        AND lower(region) ~ '^[\t-\r\x{85}\pZ]*(north|south|east|west)[\t-\r\x{85}\pZ]*$',
        false) AS quality_valid,
    row_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS row_count FROM order_feed
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at, order_date, region, store_id, product, quantity, unit_price) = 1)
WHERE in_silver <> quality_valid
