SELECT region, total_revenue, total_units_sold AS total_quantity, total_orders, avg_order_value
FROM gold_region_kpi
