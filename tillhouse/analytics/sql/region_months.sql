SELECT region, month_start, order_month, (100 * sum(revenue))::HUGEINT AS cents
FROM clean_orders GROUP BY ALL
