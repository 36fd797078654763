WITH arrivals AS (SELECT ingested_at::DATE AS load_date, source_file FROM order_feed),
days AS (
    SELECT load_date, count(DISTINCT source_file) AS file_count, count(source_file) AS row_count
    FROM (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
            AS load_date
        FROM arrivals)
    LEFT JOIN arrivals USING (load_date)
    GROUP BY load_date)
SELECT *,
    CASE WHEN row_count = 0 THEN 'MISSING' WHEN row_count * 1.5 < usual_rows THEN 'LOW'
        WHEN row_count > usual_rows * 1.5 THEN 'HIGH' ELSE 'OK' END AS status
FROM (
    SELECT *, (
        SELECT median(row_count) FROM days earlier
        WHERE days.load_date - earlier.load_date IN (7, 14, 21, 28)
        HAVING count(*) = 4) AS usual_rows
    FROM days)
