SELECT order_id, ingested_at AS rejected_at, ingested_at + INTERVAL 168 HOUR AS deadline,
    count(*) AS rejected_rows
FROM bronze_quarantine r
WHERE order_id IS NOT NULL AND deadline < (SELECT max(ingested_at) FROM order_feed)
  AND NOT EXISTS (
      SELECT 1 FROM valid_feed v
      WHERE v.order_id = r.order_id
        AND v.ingested_at BETWEEN r.ingested_at AND r.ingested_at + INTERVAL 168 HOUR)
GROUP BY ALL
