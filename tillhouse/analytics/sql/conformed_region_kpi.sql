WITH compared AS (
    SELECT region, name,
        lower(region) ~ ('^[\s\v\x85\pZ]*' || lower(name) || '[\s\v\x85\pZ]*$') AS is_exact,
        damerau_levenshtein(regexp_replace(lower(region), '[^a-z]', '?', 'g'), lower(name)) AS errors
    FROM (SELECT DISTINCT region FROM clean_orders),
        unnest(['North', 'South', 'East', 'West']) AS regions(name)),
named AS (SELECT region, name FROM compared WHERE is_exact),
mistyped AS (
    SELECT region, min(name) AS meant FROM compared WHERE errors <= 1
    GROUP BY region HAVING count(*) = 1),
homes AS (
    SELECT store_id, name AS home FROM clean_orders JOIN named USING (region)
    GROUP BY store_id, name
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY store_id))
SELECT assigned AS region, sum(revenue)::DOUBLE AS total_revenue, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    (200 * sum(revenue) + count(*))::HUGEINT // (2 * count(*)) / 100 AS avg_order_value,
    max(revenue)::DOUBLE AS max_order_value, min(revenue)::DOUBLE AS min_order_value,
    count(*) FILTER (booked <> assigned) AS reassigned_orders
FROM (
    SELECT region AS booked, coalesce(name, home, meant, 'Unassigned') AS assigned, quantity, revenue
    FROM clean_orders LEFT JOIN named USING (region) LEFT JOIN mistyped USING (region)
    LEFT JOIN homes USING (store_id))
GROUP BY assigned
