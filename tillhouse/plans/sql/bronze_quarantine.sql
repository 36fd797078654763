SELECT *, [name FOR name IN [
        if(order_id IS NULL, 'order_id', NULL), if(order_date IS NULL, 'order_date', NULL),
        if(region IS NULL, 'region', NULL), if(product IS NULL, 'product', NULL),
        if(quantity > 0, NULL, 'quantity'),
        if(unit_price > 0 AND isfinite(unit_price), NULL, 'unit_price')
    ] IF name IS NOT NULL] AS failed_columns
FROM order_feed WHERE len(failed_columns) > 0
