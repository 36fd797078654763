SELECT order_id, rejected_rows, first_rejected_at, first_valid_at,
    CASE WHEN first_valid_at IS NULL THEN 'LOST'
         WHEN first_valid_at <= first_rejected_at THEN 'ALREADY_LOADED'
         ELSE 'RECOVERED' END AS outcome,
    if(outcome = 'RECOVERED', (first_valid_at AT TIME ZONE 'UTC')::DATE
       - (first_rejected_at AT TIME ZONE 'UTC')::DATE, NULL)::INT AS days_to_recover
FROM (
    SELECT order_id, count(*) AS rejected_rows, min(ingested_at) AS first_rejected_at
    FROM bronze_quarantine WHERE order_id IS NOT NULL GROUP BY order_id)
LEFT JOIN (SELECT order_id, min(ingested_at) AS first_valid_at FROM valid_feed GROUP BY order_id)
    USING (order_id)
