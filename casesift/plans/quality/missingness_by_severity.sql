WITH filled AS (
    SELECT 'reporter_type' AS field_name, report_id FROM reports WHERE reporter_type IS NOT NULL
    UNION SELECT 'reporter_country', report_id FROM reports WHERE reporter_country IS NOT NULL
    UNION SELECT 'patient_sex', report_id FROM patients WHERE patient_sex IS NOT NULL
    UNION SELECT 'patient_age', report_id FROM patients WHERE patient_age::VARCHAR <> 'nan'
    UNION SELECT 'drug_name', report_id FROM drugs WHERE drug_name IS NOT NULL
    UNION SELECT 'pt', report_id FROM reactions WHERE pt IS NOT NULL
),
expected AS (
    SELECT report_id, severe_outcome,
           unnest(['reporter_type', 'reporter_country', 'patient_sex', 'patient_age', 'drug_name', 'pt']) AS field_name
    FROM {{severe_outcome_labels}}
)
SELECT field_name, severe_outcome, count(*) AS report_count, count(*) - count(filled.report_id) AS missing_count,
       100 * missing_count / report_count AS missing_pct
FROM expected LEFT JOIN filled USING (field_name, report_id)
GROUP BY field_name, severe_outcome
