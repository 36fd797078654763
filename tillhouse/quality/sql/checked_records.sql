SELECT * FROM checked_values WHERE file_path IS NULL
