WITH lines AS (
    SELECT table_name, CASE WHEN json_valid(line) THEN line::JSON END AS fields, fields ->> 'report_id' AS report_id
    FROM staged_lines
),
parents AS (SELECT report_id, count(*) AS copies FROM lines WHERE table_name = 'reports' GROUP BY report_id)
SELECT table_name,
       CASE WHEN table_name NOT IN ('reports', 'patients', 'drugs', 'reactions', 'outcomes') THEN 'unknown_table'
            WHEN json_type(fields) IS DISTINCT FROM 'OBJECT' THEN 'malformed_line'
            WHEN copies = 1 THEN 'accepted'
            WHEN table_name = 'reports' THEN if(report_id IS NULL, 'null_id', 'repeated_id')
            WHEN report_id IS NULL THEN 'accepted'
            ELSE if(copies IS NULL, 'missing_report', 'rejected_report')
       END AS verdict,
       count(*) AS line_count
FROM lines LEFT JOIN parents USING (report_id)
GROUP BY ALL
