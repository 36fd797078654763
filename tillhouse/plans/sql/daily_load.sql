SELECT region, sum(cents) / 100 AS total_revenue, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    max(revenue) AS max_order_value, min(revenue) AS min_order_value
FROM (SELECT *, round(revenue * 100)::HUGEINT AS cents FROM bronze_silver_job)
GROUP BY region
