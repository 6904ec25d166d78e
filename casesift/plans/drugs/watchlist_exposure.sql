SELECT term, count(DISTINCT drug_name) AS spellings, count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (role_cod = 'PS') AS suspect_count,
       count(DISTINCT report_id) FILTER (severe_outcome = 1) AS severe_count,
       severe_count / nullif(report_count, 0) AS severe_rate
FROM {{watchlist_terms}}
LEFT JOIN (FROM drugs JOIN {{severe_outcome_labels}} USING (report_id)) ON contains(upper(drug_name), term)
GROUP BY term
