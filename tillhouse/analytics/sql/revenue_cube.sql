SELECT order_month, region, product, sum(revenue)::DOUBLE AS total_revenue,
    count(*) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
    count(DISTINCT store_id) AS store_count
FROM clean_orders GROUP BY CUBE (order_month, region, product) HAVING count(*) > 0
