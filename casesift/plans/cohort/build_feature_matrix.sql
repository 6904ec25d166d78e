SELECT report_id, patient_age, patient_sex, reporter_type, reporter_country, year(receive_date) AS report_year,
       coalesce(COLUMNS(['polypharmacy_count', 'primary_suspect_count', 'is_high_risk_drug']), 0),
       (report_id IN {{severe_ids}})::INT AS severe_outcome
FROM reports
JOIN {{clean_patients}} USING (report_id)
LEFT JOIN {{drug_burden}} USING (report_id)
