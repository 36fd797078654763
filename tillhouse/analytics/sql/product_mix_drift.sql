SELECT a.store_id, a.order_month, a.orders AS total_orders, m.orders AS previous_orders,
    1 - sum(least(a.share, coalesce(b.share, 0))) AS drift
FROM product_shares a
JOIN (SELECT DISTINCT store_id, month_start, orders FROM product_shares) m
    ON m.store_id = a.store_id AND m.month_start = a.month_start - INTERVAL 1 MONTH
LEFT JOIN product_shares b
    ON b.store_id = a.store_id AND b.month_start = m.month_start AND b.product = a.product
GROUP BY ALL
