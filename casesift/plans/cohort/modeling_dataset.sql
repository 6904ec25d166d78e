SELECT report_id, reporter_type, * EXCLUDE (report_id, reporter_type, reporter_country),
       CASE WHEN patient_sex IN ('1', 'M') THEN 1 WHEN patient_sex IN ('2', 'F') THEN 0 ELSE -1 END::TINYINT AS is_male
FROM {{build_feature_matrix}}
