SELECT url, target, size_mb, count(*) OVER (PARTITION BY target) - 1 AS name_clashes
FROM (
    SELECT url, replace(string_split(url, '/')[-1], '.zip', '') AS target, max(size_mb) AS size_mb
    FROM {{manifest_entries}}
    WHERE selected AND url IS NOT NULL
    GROUP BY url
)
WHERE target NOT IN (SELECT path FROM raw_files)
