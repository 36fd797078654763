SELECT year, month, bronze_rows, coalesce(silver_rows, 0) AS silver_rows,
    coalesce(revenue, 0)::DOUBLE AS silver_revenue
FROM (SELECT year, month, count(*) AS bronze_rows FROM bronze_ingest GROUP BY ALL)
LEFT JOIN (
    SELECT year, month, count(*) AS silver_rows, sum(revenue::DECIMAL(28, 2)) AS revenue
    FROM bronze_silver_job GROUP BY ALL) USING (year, month)
