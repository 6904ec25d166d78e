SELECT delivery_id, arrived_at, report_id, patient_age, patient_sex, reporter_type, reporter_country,
       year(receive_date) AS report_year,
       list_unique([entry.medicinalproduct FOR entry IN drug_list])::BIGINT AS polypharmacy_count,
       len([1 FOR entry IN drug_list IF entry.drugcharacterization = '1']) AS primary_suspect_count,
       (len(terms) > 0)::INT AS is_high_risk_drug, severe_outcome
FROM {{feed_deliveries}}
WHERE usable AND patient_sex IS NOT NULL AND patient_age BETWEEN 0 AND 120
