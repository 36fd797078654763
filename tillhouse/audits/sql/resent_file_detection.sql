SELECT file_id, len(content) AS data_lines,
    first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id,
    original_file_id <> file_id AS is_resent
FROM (
    SELECT file_id, landed_at, list(line_text ORDER BY line_no) AS content
    FROM split_lines WHERE NOT is_header GROUP BY ALL)
