SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY revenue DESC, store_id, region, product)::INT
        AS position,
    region, store_id, product, revenue
FROM (
    SELECT 'top_stores' AS report, region, store_id, NULL::VARCHAR AS product,
        total_revenue AS revenue
    FROM report_top_stores
    UNION ALL SELECT 'region_share', region, NULL, NULL, total_revenue FROM gold_region_kpi
    UNION ALL SELECT 'top_products', NULL, NULL, product, total_revenue FROM gold_top_products
    UNION ALL SELECT 'grand_total', NULL, NULL, NULL, grand_total_revenue FROM report_grand_total
    UNION ALL SELECT 'top_store_per_region', region, top_store_id, NULL, top_store_revenue
    FROM report_top_store_per_region
    UNION ALL SELECT 'direct_file_regions', region, NULL, NULL, total_revenue
    FROM report_direct_file_regions)
