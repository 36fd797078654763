SELECT store_id,
    CASE WHEN store_id IS NULL THEN 'NO_STORE_ID' WHEN count(listed) = 0 THEN 'UNLISTED'
         WHEN count(order_id) = 0 THEN 'NO_ORDERS'
         WHEN bool_or(order_date NOT BETWEEN opened_on AND closed_on) THEN 'OUTSIDE_DATES'
         ELSE 'OK' END AS status,
    count(order_id) AS total_orders,
    count(*) FILTER (order_date < opened_on) AS orders_before_opening,
    count(*) FILTER (order_date > closed_on) AS orders_after_closing,
    coalesce(sum(revenue) FILTER (listed IS NULL OR order_date NOT BETWEEN opened_on AND closed_on),
             0)::DOUBLE AS doubtful_revenue
FROM (SELECT * FROM clean_orders FULL JOIN (SELECT *, true AS listed FROM store_list) USING (store_id))
GROUP BY store_id
