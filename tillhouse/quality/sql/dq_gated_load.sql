SELECT source_file, count(*) AS total_records, count(*) FILTER (sound AND leads) AS valid_records,
    (20000 * valid_records + total_records) // (2 * total_records) / 100 AS quality_score,
    if(quality_score >= 90, 'RELEASED', 'HELD') AS decision,
    if(decision = 'RELEASED', total_records, 0) AS released_rows,
    total_records - released_rows AS held_rows
FROM (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY source_file, order_id) AS leads
    FROM checked_records)
GROUP BY source_file
