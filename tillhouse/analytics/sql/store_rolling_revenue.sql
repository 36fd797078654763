SELECT d.store_id, d.order_date,
    sum(revenue) FILTER (o.order_date = d.order_date)::DOUBLE AS day_revenue,
    sum(revenue) FILTER (o.order_date > d.order_date - 7)::DOUBLE AS revenue_7d,
    sum(revenue)::DOUBLE AS revenue_28d, count(DISTINCT product) AS products_28d
FROM store_days d
JOIN (SELECT *, order_date + unnest(range(28))::INT AS counted_on FROM clean_orders) o
    ON o.store_id = d.store_id AND counted_on = d.order_date
GROUP BY ALL
