SELECT * FROM gold_region_kpi ORDER BY total_revenue DESC, region LIMIT 5
