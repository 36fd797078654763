SELECT rank, product, total_revenue, total_units_sold, avg_unit_price FROM gold_top_products
