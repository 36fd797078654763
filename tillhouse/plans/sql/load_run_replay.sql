SELECT run_id, raw_path, if(file_id IS NULL, 'FILE_NOT_FOUND', 'LOADED') AS status,
    if(file_id IS NULL, NULL, (SELECT count(*) FROM typed_lines t WHERE t.file_path = raw_path))
        AS rows_read,
    if(file_id IS NULL, NULL,
       (SELECT count(*) FROM bronze_ingest WHERE ingestion_source = raw_path)) AS rows_valid
FROM requested_paths LEFT JOIN raw_files ON file_path = raw_path AND landed_at <= started_at
