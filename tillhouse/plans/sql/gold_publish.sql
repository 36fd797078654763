SELECT table_name, count(total_orders) AS row_count,
    coalesce(sum(total_revenue::DECIMAL(28, 2)), 0)::DOUBLE AS total_revenue,
    coalesce(sum(total_orders), 0)::BIGINT AS total_orders
FROM (SELECT unnest(['region_kpi', 'top5_products', 'store_performance']) AS table_name)
LEFT JOIN (
    SELECT 'region_kpi' AS table_name, total_revenue, total_orders FROM gold_region_kpi
    UNION ALL SELECT 'top5_products', total_revenue, total_orders FROM gold_top_products
    UNION ALL SELECT 'store_performance', total_revenue, total_orders FROM gold_store_performance
) USING (table_name)
GROUP BY table_name
