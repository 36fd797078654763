SELECT order_id, count(*) AS row_count,
    count(DISTINCT (order_date, standard_region, store_id, product, quantity, unit_price))
        AS variant_count,
    list_where(
        ['order_date', 'region', 'store_id', 'product', 'quantity', 'unit_price'],
        [count(DISTINCT order_date) > 1, count(DISTINCT standard_region) > 1,
         count(DISTINCT [store_id]) > 1, count(DISTINCT product) > 1,
         count(DISTINCT quantity) > 1, count(DISTINCT unit_price) > 1]) AS differing_columns,
    min(revenue)::DOUBLE AS min_revenue, max(revenue)::DOUBLE AS max_revenue
FROM priced_feed GROUP BY order_id HAVING count(*) > 1
