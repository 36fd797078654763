SELECT product, sum(revenue)::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
    count(*) AS total_orders,
    floor(200 * sum(unit_price::VARCHAR::DECIMAL(28, 12)) + count(*))::HUGEINT
        // (2 * count(*)) / 100 AS avg_unit_price
FROM clean_orders GROUP BY product
