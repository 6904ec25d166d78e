SELECT report_id, patient_age::DOUBLE AS patient_age, is_male::DOUBLE AS is_male,
       COLUMNS(['polypharmacy_count', 'primary_suspect_count', 'is_high_risk_drug'])::DOUBLE,
       coalesce(report_year, -1)::DOUBLE AS report_year,
       if(regexp_full_match(reporter_type, '[0-9]+'), try_cast(reporter_type AS DOUBLE), -1) AS reporter_type,
       severe_outcome AS label
FROM {{modeling_dataset}}
