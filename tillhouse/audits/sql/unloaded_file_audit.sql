SELECT file_id, (SELECT count(*) FROM typed_lines t WHERE t.file_id = f.file_id) AS data_lines,
    count(*) FILTER (landed_at <= started_at) AS load_count,
    count(*) FILTER (landed_at > started_at) AS early_requests,
    min(started_at) FILTER (landed_at <= started_at) AS first_loaded_at,
    CASE load_count WHEN 0 THEN 'NEVER_LOADED' WHEN 1 THEN 'LOADED_ONCE' ELSE 'RELOADED' END
        AS status
FROM raw_files f LEFT JOIN requested_paths ON raw_path = file_path GROUP BY file_id
