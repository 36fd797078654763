SELECT f.file_path,
    [name FOR name IN ['OrderID', 'OrderDate', 'Region', 'StoreID', 'Product', 'Quantity',
                       'UnitPrice']
     IF NOT list_contains(coalesce(fields, []), name)] AS missing_columns,
    len(missing_columns)::INT AS issue_count, 'CRITICAL' AS severity
FROM raw_files f LEFT JOIN split_lines l ON f.file_id = l.file_id AND is_header
WHERE issue_count > 0
