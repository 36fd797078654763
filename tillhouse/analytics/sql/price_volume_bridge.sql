SELECT region, order_month, change::DOUBLE AS revenue_change, round(volume, 6) AS volume_effect,
    round(change - fresh - dropped - volume, 6) AS price_effect,
    fresh::DOUBLE AS new_product_effect, dropped::DOUBLE AS dropped_product_effect
FROM (
    SELECT a.region, a.order_month, sum(a.revenue) - m.cents * 0.01 AS change,
        coalesce(fsum((a.units - b.units) * b.revenue / b.units), 0) AS volume,
        sum(if(b.revenue IS NULL, a.revenue, 0)) AS fresh,
        coalesce(sum(b.revenue), 0) - m.cents * 0.01 AS dropped
    FROM product_months a
    JOIN region_months m ON m.region = a.region AND m.month_start = a.month_start - INTERVAL 1 MONTH
    LEFT JOIN product_months b
        ON b.region = a.region AND b.month_start = m.month_start AND b.product = a.product
    GROUP BY a.region, a.order_month, m.cents)
