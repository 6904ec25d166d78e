WITH lines AS {{whole_lines}}
SELECT field_name, raw_value, count(*) AS line_count
FROM (
    SELECT 'receive_date' AS field_name, date_text AS raw_value
    FROM lines WHERE table_name = 'reports' AND {{date_of_text}} IS NULL
    UNION ALL
    SELECT 'patient_age', age_text FROM lines WHERE table_name = 'patients' AND {{age_of_text}} IS NULL
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
