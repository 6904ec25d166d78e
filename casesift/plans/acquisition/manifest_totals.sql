SELECT count(*) AS partition_count, coalesce(sum(size_mb), 0) / 1024 AS compressed_gb
FROM {{manifest_entries}}
WHERE selected
