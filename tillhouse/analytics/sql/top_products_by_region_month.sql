SELECT a.region, a.order_month, a.rank, a.product, a.revenue::DOUBLE AS total_revenue,
    b.rank AS previous_rank
FROM product_months a
LEFT JOIN product_months b ON a.region = b.region AND a.product = b.product
    AND a.month_start = b.month_start + INTERVAL 1 MONTH
WHERE a.rank <= 5
