SELECT a.region, a.order_month, a.cents / 100 AS total_revenue,
    sum(a.cents) OVER (PARTITION BY a.region, year(a.month_start) ORDER BY a.month_start) / 100
        AS ytd_revenue,
    sign(a.cents - m.cents) * ((20000 * abs(a.cents - m.cents) + m.cents) // nullif(2 * m.cents, 0))
        / 100 AS month_growth_pct,
    sign(a.cents - y.cents) * ((20000 * abs(a.cents - y.cents) + y.cents) // nullif(2 * y.cents, 0))
        / 100 AS year_growth_pct
FROM region_months a
LEFT JOIN region_months m
    ON m.region = a.region AND m.month_start = a.month_start - INTERVAL 1 MONTH
LEFT JOIN region_months y
    ON y.region = a.region AND y.month_start = a.month_start - INTERVAL 1 YEAR
