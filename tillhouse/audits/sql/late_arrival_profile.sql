SELECT store_id, total_orders, future_orders, late_orders,
    lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag,
    lags[-1] AS max_lag
FROM (
    SELECT store_id, count(*) AS total_orders, count(*) FILTER (days < 0) AS future_orders,
        count(*) FILTER (days > 1) AS late_orders,
        list(days::INT ORDER BY days) FILTER (days >= 0) AS lags
    FROM (SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE - order_date AS days FROM clean_orders)
    GROUP BY store_id)
