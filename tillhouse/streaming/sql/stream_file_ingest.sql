SELECT source_file, count(quantity) AS valid_rows, lines - count(quantity) AS rejected_rows,
    coalesce(sum(quantity), 0)::BIGINT AS valid_quantity
FROM (SELECT file_path AS source_file, count(*) AS lines FROM typed_lines GROUP BY file_path)
LEFT JOIN bronze_ingest ON ingestion_source = source_file
GROUP BY source_file, lines
