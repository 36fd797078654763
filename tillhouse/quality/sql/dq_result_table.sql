SELECT position::INT AS position, check_name, result, if(faults = 0, '✅', '⚠️') AS status
FROM (
    SELECT unnest(range(1, 12)) AS position,
        unnest(['Total Records', 'Valid Records', 'Invalid Records', 'Quality Score', 'Null Values',
                'Invalid Quantity', 'Invalid Price', 'Invalid Region', 'Duplicate OrderIDs',
                'Invalid Dates', 'Unknown Products']) AS check_name,
        unnest([total_records, valid_records, invalid_records]::VARCHAR[] || [data_quality_score]
               || counts::VARCHAR[]) AS result,
        unnest([0, invalid_records, invalid_records, 0] || counts) AS faults
    FROM (
        SELECT *, [null_values, invalid_quantity, invalid_price, invalid_region,
                   duplicate_order_ids, invalid_dates, unknown_products] AS counts
        FROM quality_counts))
