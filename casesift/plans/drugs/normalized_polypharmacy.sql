SELECT report_id, count(DISTINCT drug_name) AS raw_count,
       count(DISTINCT nullif(regexp_extract_all(upper(drug_name), '[\pL\pN]+'), [])) AS normalized_count
FROM drugs
WHERE report_id IS NOT NULL
GROUP BY report_id
