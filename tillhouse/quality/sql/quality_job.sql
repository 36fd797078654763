SELECT file_path, total_records, valid_records, total_records - valid_records AS invalid_records,
    (20000 * valid_records + total_records) // nullif(2 * total_records, 0) / 100 AS quality_score,
    9 - list_count(failed)::INT AS checks_passed, list_count(failed)::INT AS checks_failed,
    [name FOR name IN failed IF name IS NOT NULL] AS failed_checks
FROM (
    SELECT file_path, count(row_no) AS total_records, count(*) FILTER (is_valid) AS valid_records,
        [if(bool_or(duplicate_order_id), 'DUPLICATE_ORDER_ID', NULL),
         if(bool_or(invalid_date), 'INVALID_DATE', NULL),
         if(bool_or(invalid_quantity), 'INVALID_QUANTITY', NULL),
         if(bool_or(invalid_region), 'INVALID_REGION', NULL),
         if(bool_or(invalid_unit_price), 'INVALID_UNIT_PRICE', NULL),
         if(max(issue_count) > 0, 'MISSING_COLUMNS', NULL),
         if(bool_or(non_positive_revenue), 'NON_POSITIVE_REVENUE', NULL),
         if(sum(null_cells) > 0, 'NULL_VALUES', NULL),
         if(bool_or(unknown_product), 'UNKNOWN_PRODUCT', NULL)] AS failed
    FROM raw_files
    LEFT JOIN dq_missing_columns USING (file_path)
    LEFT JOIN checked_values USING (file_path)
    GROUP BY file_path)
