SELECT file_path,
    CASE WHEN file_path = 'sales/year=2025/month=01/orders.csv' THEN '2025-06-03 02:00'
         WHEN starts_with(file_path, 'sales/year=2025/month=02/') THEN '2025-06-02 02:00'
         ELSE '2025-06-01 02:00' END::TIMESTAMP AT TIME ZONE 'UTC' AS run_timestamp,
    total_records, valid_records, invalid_records, quality_score, failed_checks
FROM quality_job
