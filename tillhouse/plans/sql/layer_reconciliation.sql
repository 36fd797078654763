SELECT
    unnest(['raw', 'rejected', 'bronze', 'duplicates', 'silver', 'product_summary',
            'region_summary', 'region_kpi', 'store_performance']) AS layer,
    unnest([raw, raw - bronze, bronze, bronze - silver, silver, products, regions, regions, stores])
        AS row_count,
    unnest([NULL, NULL, gross, gross - net, net, net, net, net, net])::DOUBLE AS total_revenue
FROM (
    SELECT (SELECT count(*) FROM order_feed) AS raw, (SELECT count(*) FROM priced_feed) AS bronze,
        (SELECT coalesce(sum(revenue), 0) FROM priced_feed) AS gross, count(*) AS silver,
        coalesce(sum(revenue), 0) AS net, count(DISTINCT product) AS products,
        count(DISTINCT region) AS regions, count(DISTINCT (store_id, region)) AS stores
    FROM clean_orders)
