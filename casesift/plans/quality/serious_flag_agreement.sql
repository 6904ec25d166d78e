SELECT stated, codes, count(*) AS report_count, regexp_matches(codes, 'DE|LT|HO')::INT AS severe_outcome,
       (stated = 'serious' AND codes = '') OR (stated = 'not_serious' AND codes <> '') AS contradicts
FROM (
    SELECT CASE serious WHEN '1' THEN 'serious' WHEN '2' THEN 'not_serious' ELSE 'unknown' END AS stated,
           coalesce(string_agg(DISTINCT outcome_code, '+' ORDER BY outcome_code)
                    FILTER (outcome_code IN ('CA', 'DE', 'DS', 'HO', 'LT', 'OT')), '') AS codes
    FROM reports LEFT JOIN outcomes USING (report_id)
    GROUP BY report_id, serious
)
GROUP BY stated, codes
