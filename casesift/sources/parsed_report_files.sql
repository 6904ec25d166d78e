-- The files that ingestion reads, with their status and their list of reports.
SELECT path, content, results,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN len(results) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM (
    SELECT path, content, CASE WHEN json_valid(content) THEN content::JSON END AS document,
           json_extract(document, '$.results[*]') AS results
    FROM raw_files
    WHERE ends_with(path, '.json') AND NOT contains(path, '/')
)
