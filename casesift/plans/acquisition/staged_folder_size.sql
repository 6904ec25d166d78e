SELECT count(*) FILTER (NOT is_link) AS file_count,
       coalesce(sum(strlen(content)) FILTER (NOT is_link), 0)::BIGINT AS total_bytes,
       total_bytes / 1024 ^ 3 AS total_gb,
       count(*) FILTER (is_link) AS links_skipped
FROM raw_files
