SELECT store_id, region,
    first(region) OVER (PARTITION BY store_id ORDER BY count(*) DESC, region) AS home_region,
    count(*) AS total_orders, sum(revenue)::DOUBLE AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS order_share
FROM clean_orders WHERE store_id IS NOT NULL GROUP BY store_id, region
QUALIFY region <> home_region
