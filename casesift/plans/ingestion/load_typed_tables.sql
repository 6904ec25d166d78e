WITH lines AS {{whole_lines}},
accepted AS (SELECT report_id FROM lines WHERE table_name = 'reports' GROUP BY report_id HAVING count(report_id) = 1)
SELECT table_name, report_id, {{date_of_text}} AS receive_date, serious, reporter_type, reporter_country,
       patient_sex, {{age_of_text}} AS patient_age, drug_name, role_cod, pt, outcome_code
FROM (
    SELECT table_name, report_id, date_text, serious, reporter_type, reporter_country
    FROM lines WHERE table_name = 'reports'
    UNION ALL BY NAME SELECT table_name, report_id, patient_sex, age_text FROM lines WHERE table_name = 'patients'
    UNION ALL BY NAME SELECT table_name, report_id, drug_name, role_cod FROM lines WHERE table_name = 'drugs'
    UNION ALL BY NAME SELECT table_name, report_id, pt FROM lines WHERE table_name = 'reactions'
    UNION ALL BY NAME SELECT table_name, report_id, outcome_code FROM lines WHERE table_name = 'outcomes'
)
WHERE report_id IN (FROM accepted) OR (report_id IS NULL AND table_name <> 'reports')
