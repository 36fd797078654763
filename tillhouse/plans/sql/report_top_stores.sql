SELECT store_id, region, total_revenue, total_orders, avg_order_value
FROM gold_store_performance ORDER BY total_revenue DESC, store_id, region LIMIT 10
