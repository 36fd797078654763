SELECT sum(revenue)::DOUBLE AS grand_total_revenue, nullif(count(*), 0) AS grand_total_orders,
    sum(quantity)::BIGINT AS grand_total_units,
    (SELECT sum(avg_order_value::DECIMAL(28, 2)) / count(*) FROM gold_region_kpi)
        AS overall_avg_order_value,
    (200 * sum(revenue) + count(*))::HUGEINT // (2 * count(*)) / 100 AS weighted_avg_order_value
FROM clean_orders
