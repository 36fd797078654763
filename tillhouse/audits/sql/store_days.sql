SELECT store_id, order_date, count(*) AS total_orders
FROM clean_orders WHERE store_id IS NOT NULL GROUP BY ALL
