SELECT file_id, file_path, landed_at, line_no, line_text, is_header,
    [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
     FOR field IN regexp_extract_all(',' || content, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN is_header AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END
            AS content
    FROM raw_lines JOIN raw_files USING (file_id))
WHERE is_header OR trim(line_text, ' ') <> ''
