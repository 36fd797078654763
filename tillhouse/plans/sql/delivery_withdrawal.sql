WITH withdrawn AS (
    SELECT source_file FROM order_feed f GROUP BY source_file
    HAVING 10 * (SELECT count(*) FROM valid_feed v WHERE v.source_file = f.source_file) < 9 * count(*)),
remaining AS (
    SELECT * FROM priced_feed ANTI JOIN withdrawn USING (source_file)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at, order_date, region, store_id, product, quantity, unit_price,
            source_file) = 1)
SELECT order_id, if(n.source_file IS NULL, 'REMOVED', 'REPLACED') AS outcome,
    o.source_file AS old_source, o.order_date AS old_order_date, o.revenue::DOUBLE AS old_revenue,
    n.source_file AS new_source, n.order_date AS new_order_date, n.revenue::DOUBLE AS new_revenue
FROM clean_orders o LEFT JOIN remaining n USING (order_id)
WHERE o.source_file IN (FROM withdrawn)
