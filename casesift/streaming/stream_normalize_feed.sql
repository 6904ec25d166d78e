WITH kept AS (FROM {{feed_deliveries}} WHERE usable)
SELECT delivery_id, 'reports' AS table_name, report_id, receive_date, serious, reporter_type, reporter_country FROM kept
UNION ALL BY NAME
SELECT delivery_id, 'patients' AS table_name, report_id, patient_sex, patient_age FROM kept
UNION ALL BY NAME
SELECT delivery_id, 'drugs' AS table_name, report_id, entry.medicinalproduct AS drug_name,
       if(entry.drugcharacterization = '1', 'PS', 'C') AS role_cod
FROM (SELECT delivery_id, report_id, unnest(drug_list) AS entry FROM kept)
UNION ALL BY NAME
SELECT delivery_id, 'reactions' AS table_name, report_id, unnest(reaction_list).reactionmeddrapt AS pt FROM kept
UNION ALL BY NAME
SELECT delivery_id, 'outcomes' AS table_name, report_id, unnest(codes) AS outcome_code FROM kept
