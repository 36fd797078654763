SELECT strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month,
    count(*) AS row_count
FROM valid_feed GROUP BY ALL
