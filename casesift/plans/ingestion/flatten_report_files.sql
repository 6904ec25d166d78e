WITH kept AS (SELECT * FROM {{file_reports}} WHERE report_id <> 'UNKNOWN')
SELECT 'reports' AS table_name, report_id, date_text AS receive_date, serious, reporter_type, reporter_country FROM kept
UNION ALL BY NAME
SELECT 'patients' AS table_name, report_id, patient_sex, age_text AS patient_age FROM kept
UNION ALL BY NAME
SELECT 'drugs' AS table_name, report_id, entry.medicinalproduct AS drug_name,
       if(entry.drugcharacterization = '1', 'PS', 'C') AS role_cod
FROM (SELECT report_id, unnest(drug_list) AS entry FROM kept)
UNION ALL BY NAME
SELECT 'reactions' AS table_name, report_id, unnest(reaction_list).reactionmeddrapt AS pt FROM kept
UNION ALL BY NAME
SELECT 'outcomes' AS table_name, report_id, unnest(codes) AS outcome_code FROM kept
