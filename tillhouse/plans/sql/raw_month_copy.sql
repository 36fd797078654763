SELECT order_id, order_date, region, store_id, product, quantity, unit_price,
    file_path AS source_file,
    nullif(regexp_extract(file_path, 'year=([^/]*)/', 1), '') AS year,
    nullif(regexp_extract(file_path, 'month=([^/]*)/', 1), '') AS month
FROM typed_lines
