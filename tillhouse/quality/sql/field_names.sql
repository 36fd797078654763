SELECT unnest(['order_id', 'order_date', 'region', 'store_id', 'product', 'quantity', 'unit_price'])
    AS column_name
