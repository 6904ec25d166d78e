WITH groups AS MATERIALIZED {{duplicate_case_groups}}, kept AS (
    SELECT case_id, coalesce(min(report_id) FILTER (report_id IN (SELECT report_id FROM reports)), case_id) AS kept_as
    FROM groups GROUP BY case_id
)
SELECT filing_id,
       CASE WHEN reports.report_id IS NOT NULL THEN 'id_taken'
            WHEN kept_as <> filing_id::TEXT THEN 'retold' ELSE 'inserted' END AS action,
       CASE WHEN action = 'retold' THEN kept_as ELSE filing_id::TEXT END AS report_id
FROM case_filings
LEFT JOIN reports ON reports.report_id = filing_id::TEXT
LEFT JOIN groups ON groups.report_id = filing_id::TEXT
LEFT JOIN kept USING (case_id)
