SELECT store_id, month_start, order_month, product,
    sum(count(*)) OVER (PARTITION BY store_id, month_start)::BIGINT AS orders,
    count(*) / orders AS share
FROM clean_orders WHERE store_id IS NOT NULL GROUP BY store_id, month_start, order_month, product
