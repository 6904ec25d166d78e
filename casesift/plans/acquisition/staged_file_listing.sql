SELECT path, is_link, strlen(content) AS size_bytes, regexp_full_match(path, '[^/]*\.json') AS is_report_file
FROM raw_files
