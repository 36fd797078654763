SELECT batch_month, rows_in, rows_in - coalesce(valid, 0) AS rejected,
    coalesce(known, 0) AS already_present, coalesce(valid - known - fresh, 0) AS repeats_in_batch,
    coalesce(fresh, 0) AS inserted,
    sum(coalesce(fresh, 0)) OVER (ORDER BY batch_month)::BIGINT AS silver_rows
FROM (
    SELECT strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS batch_month, count(*) AS rows_in
    FROM order_feed GROUP BY ALL)
LEFT JOIN (
    SELECT batch_month, count(*) AS valid, count(*) FILTER (batch_month > first_month) AS known,
        count(DISTINCT order_id) FILTER (batch_month = first_month) AS fresh
    FROM (
        SELECT order_id, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS batch_month,
            min(batch_month) OVER (PARTITION BY order_id) AS first_month
        FROM valid_feed)
    GROUP BY batch_month) USING (batch_month)
