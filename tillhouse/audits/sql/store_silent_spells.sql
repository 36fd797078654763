SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS silent_days,
    max(day) = DATE '2025-04-30' AS ongoing
FROM (
    SELECT store_id, day, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INT AS spell
    FROM (
        SELECT store_id,
            unnest(generate_series(min(order_date), DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS day
        FROM store_days WHERE order_date BETWEEN '2024-01-01' AND '2025-04-30' GROUP BY store_id
        EXCEPT SELECT store_id, order_date FROM store_days))
GROUP BY store_id, spell HAVING count(*) >= 7
