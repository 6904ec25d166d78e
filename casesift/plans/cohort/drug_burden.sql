SELECT report_id, list_unique(list(drug_name))::BIGINT AS polypharmacy_count,
       count(*) FILTER (role_cod = 'PS') AS primary_suspect_count,
       (report_id IN (
           SELECT report_id FROM drugs JOIN {{watchlist_terms}} ON contains(upper(drug_name), term)
       ) IS TRUE)::INT AS is_high_risk_drug
FROM drugs
WHERE report_id IS NOT NULL
GROUP BY report_id
