-- Each drug of each stored report once, and whether it is a suspect there.
SELECT report_id, upper(trim(drug_name, ' ')) AS drug, coalesce(bool_or(role_cod = 'PS'), false) AS suspect,
       (report_id IN {{severe_ids}})::INT AS severe
FROM drugs SEMI JOIN reports USING (report_id)
WHERE trim(drug_name, ' ') <> ''
GROUP BY report_id, drug
