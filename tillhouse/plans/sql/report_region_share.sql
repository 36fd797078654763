SELECT region, total_revenue, total_orders, total_units_sold,
    (20000 * cents + sum(cents) OVER ()) // nullif(2 * sum(cents) OVER (), 0) / 100
        AS revenue_share_pct
FROM (SELECT *, round(total_revenue * 100)::HUGEINT AS cents FROM gold_region_kpi)
