-- The staged lines that are complete JSON objects, with every field that any relation has.
SELECT table_name, fields ->> 'report_id' AS report_id, fields ->> 'receive_date' AS date_text,
       fields ->> 'serious' AS serious, fields ->> 'reporter_type' AS reporter_type,
       fields ->> 'reporter_country' AS reporter_country, fields ->> 'patient_sex' AS patient_sex,
       fields ->> 'patient_age' AS age_text, fields ->> 'drug_name' AS drug_name, fields ->> 'role_cod' AS role_cod,
       fields ->> 'pt' AS pt, fields ->> 'outcome_code' AS outcome_code
FROM (SELECT table_name, CASE WHEN json_valid(line) THEN line::JSON END AS fields FROM staged_lines)
WHERE json_type(fields) = 'OBJECT'
