SELECT path, status, count(report_id) AS report_rows, count(report_id) AS patient_rows,
       coalesce(sum(len(drug_list)), 0)::BIGINT AS drug_rows,
       coalesce(sum(len(reaction_list)), 0)::BIGINT AS reaction_rows,
       coalesce(sum(len(codes)), 0)::BIGINT AS outcome_rows
FROM {{parsed_report_files}}
LEFT JOIN (FROM {{file_reports}} WHERE report_id <> 'UNKNOWN') USING (path)
WHERE content <> ''
GROUP BY path, status
