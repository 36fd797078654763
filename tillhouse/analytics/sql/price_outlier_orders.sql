SELECT order_id, product, unit_price, middle::DOUBLE AS median_price, revenue::DOUBLE AS revenue,
    if(price > middle, 'HIGH', 'LOW') AS direction
FROM (
    SELECT *, unit_price::VARCHAR::DECIMAL(28, 12) AS price,
        (quantile_disc(price, 0.5) OVER same - quantile_disc(-price, 0.5) OVER same) * 0.5 AS middle
    FROM clean_orders WINDOW same AS (PARTITION BY product) QUALIFY count(*) OVER same >= 5)
WHERE price > 5 * middle OR 5 * price < middle
