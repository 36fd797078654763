SELECT d.file_path, d.line_no,
    nullif(d.fields[list_position(h.fields, 'OrderID')], '') AS order_id,
    nullif(d.fields[list_position(h.fields, 'OrderDate')], '') AS order_date,
    nullif(d.fields[list_position(h.fields, 'Region')], '') AS region,
    nullif(d.fields[list_position(h.fields, 'StoreID')], '') AS store_id,
    nullif(d.fields[list_position(h.fields, 'Product')], '') AS product,
    nullif(d.fields[list_position(h.fields, 'Quantity')], '') AS quantity,
    nullif(d.fields[list_position(h.fields, 'UnitPrice')], '') AS unit_price
FROM split_lines d JOIN split_lines h USING (file_id) WHERE h.is_header AND NOT d.is_header
