SELECT product, total_revenue, total_quantity AS total_units_sold, total_orders, avg_unit_price,
    row_number() OVER (ORDER BY total_revenue DESC, product) AS rank
FROM silver_product_summary QUALIFY rank <= 5
