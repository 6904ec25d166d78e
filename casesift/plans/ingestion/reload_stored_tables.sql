SELECT 'reports' AS table_name, count(*) AS row_count, count(DISTINCT report_id) AS report_count,
       'report_id,receive_date,serious,reporter_type,reporter_country' AS column_names
FROM reports
UNION ALL SELECT 'patients', count(*), count(DISTINCT report_id), 'report_id,patient_sex,patient_age' FROM patients
UNION ALL SELECT 'drugs', count(*), count(DISTINCT report_id), 'report_id,drug_name,role_cod' FROM drugs
UNION ALL SELECT 'reactions', count(*), count(DISTINCT report_id), 'report_id,pt' FROM reactions
UNION ALL SELECT 'outcomes', count(*), count(DISTINCT report_id), 'report_id,outcome_code' FROM outcomes
