SELECT path, coalesce(status, 'ignored') AS status,
       count(*) FILTER (report_id <> 'UNKNOWN') AS kept_reports,
       count(report_index) - kept_reports AS dropped_reports
FROM raw_files
LEFT JOIN {{parsed_report_files}} USING (path)
LEFT JOIN {{file_reports}} USING (path)
GROUP BY 1, 2
