SELECT region, store_id AS top_store_id, total_revenue AS top_store_revenue,
    total_orders AS top_store_orders
FROM gold_store_performance
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, store_id) = 1
