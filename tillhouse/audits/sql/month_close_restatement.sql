SELECT order_month, region, orders_at_close, closed / 100 AS revenue_at_close, orders_now,
    latest / 100 AS revenue_now,
    (20000 * (latest - closed) + closed) // nullif(2 * closed, 0) / 100 AS restated_pct,
    last_change_at
FROM (
    SELECT order_month, region, count(*) FILTER (in_time) AS orders_at_close,
        count(*) AS orders_now, (100 * sum(if(in_time, revenue, 0)))::HUGEINT AS closed,
        (100 * sum(revenue))::HUGEINT AS latest, max(ingested_at) AS last_change_at
    FROM (
        SELECT *, ingested_at AT TIME ZONE 'UTC' < month_start + INTERVAL '1 month 1 day' AS in_time
        FROM clean_orders)
    GROUP BY ALL)
