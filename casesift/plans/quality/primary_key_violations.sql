SELECT if(report_id IS NULL, 'null', 'repeated') AS violation, report_id, count(*) AS line_count,
       count(DISTINCT [date_text, serious, reporter_type, reporter_country]) AS version_count
FROM {{whole_lines}}
WHERE table_name = 'reports'
GROUP BY report_id
HAVING report_id IS NULL OR count(*) > 1
