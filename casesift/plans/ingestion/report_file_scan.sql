SELECT path, report_index, report_id AS safetyreportid, date_text AS receivedate,
       patient_sex AS patientsex, age_text AS patientonsetage,
       [entry.medicinalproduct FOR entry IN drug_list] AS drug_names,
       [entry.reactionmeddrapt FOR entry IN reaction_list] AS reaction_terms
FROM {{file_reports}}
