SELECT batch_month, region, sum(revenue)::DOUBLE AS total_revenue, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    (200 * sum(revenue) + count(*))::HUGEINT // (2 * count(*)) / 100 AS avg_order_value,
    max(revenue)::DOUBLE AS max_order_value, min(revenue)::DOUBLE AS min_order_value
FROM clean_orders
JOIN (
    SELECT DISTINCT strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS batch_month
    FROM clean_orders
) ON strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') <= batch_month
GROUP BY batch_month, region
