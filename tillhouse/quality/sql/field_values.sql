SELECT column_name, value, count(*) AS copies
FROM order_text UNPIVOT INCLUDE NULLS (
    value FOR column_name IN
        (order_id, order_date, region, store_id, product, quantity, unit_price))
GROUP BY ALL
