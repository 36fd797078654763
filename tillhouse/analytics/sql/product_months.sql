SELECT region, month_start, order_month, product, sum(revenue) AS revenue, sum(quantity) AS units,
    row_number() OVER (PARTITION BY region, month_start ORDER BY sum(revenue) DESC, product) AS rank
FROM clean_orders GROUP BY region, month_start, order_month, product
