WITH lines AS {{whole_lines}}
SELECT table_name, report_id, count(*) AS line_count
FROM lines ANTI JOIN (SELECT report_id FROM lines WHERE table_name = 'reports') USING (report_id)
WHERE table_name IN ('patients', 'drugs', 'reactions', 'outcomes') AND report_id IS NOT NULL
GROUP BY ALL
