SELECT file_path AS source_file, line_text AS corrupt_record,
    CASE WHEN len(fields) < 7 THEN 'TOO_FEW_FIELDS'
         WHEN len(fields) > 7 THEN 'TOO_MANY_FIELDS'
         WHEN fields[1] <> '' AND order_id IS NULL OR fields[2] <> '' AND order_date IS NULL
           OR fields[4] <> '' AND store_id IS NULL OR fields[6] <> '' AND quantity IS NULL
           OR fields[7] <> '' AND unit_price IS NULL THEN 'BAD_VALUE' END AS reason,
    order_id
FROM typed_lines WHERE reason IS NOT NULL
