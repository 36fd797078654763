SELECT store_id, region, sum(revenue)::DOUBLE AS total_revenue, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    (200 * sum(revenue) + count(*))::HUGEINT // (2 * count(*)) / 100 AS avg_order_value,
    count(DISTINCT product) AS unique_products
FROM clean_orders GROUP BY store_id, region
