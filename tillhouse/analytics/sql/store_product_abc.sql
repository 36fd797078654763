SELECT store_id, product, own::DOUBLE AS total_revenue, reached::DOUBLE AS cumulative_revenue,
    CASE WHEN reached - own < 0.80 * whole THEN 'A' WHEN reached - own < 0.95 * whole THEN 'B'
         ELSE 'C' END AS abc_class
FROM (
    SELECT store_id, product, sum(revenue) AS own, sum(own) OVER (PARTITION BY store_id) AS whole,
        sum(own) OVER (PARTITION BY store_id ORDER BY own DESC, product) AS reached
    FROM clean_orders WHERE store_id IS NOT NULL GROUP BY store_id, product)
