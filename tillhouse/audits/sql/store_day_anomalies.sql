SELECT today.store_id, today.order_date, today.total_orders,
    median(coalesce(earlier.total_orders, 0)) AS usual_orders
FROM (SELECT *, order_date - unnest(range(7, 57, 7))::INT AS compared_day FROM store_days) today
LEFT JOIN store_days earlier
    ON earlier.store_id = today.store_id AND earlier.order_date = compared_day
GROUP BY ALL
HAVING usual_orders > 0 AND today.total_orders >= greatest(4 * usual_orders, usual_orders + 4)
