SELECT order_date, region, count(*) FILTER (on_time) AS total_orders,
    sum(if(on_time, revenue, 0))::DOUBLE AS total_revenue,
    count(*) FILTER (NOT on_time) AS aside_orders,
    sum(if(on_time, 0, revenue))::DOUBLE AS aside_revenue
FROM (
    SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE - order_date BETWEEN 0 AND 7 AS on_time
    FROM clean_orders)
GROUP BY ALL
