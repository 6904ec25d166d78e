WITH cells AS (
    FROM (SELECT 'reports' AS table_name, COLUMNS(*)::VARCHAR FROM reports)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (report_id, receive_date, serious, reporter_type, reporter_country))
    UNION ALL
    FROM (SELECT 'patients', * REPLACE (nullif((patient_age + 0)::VARCHAR, 'nan') AS patient_age) FROM patients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (report_id, patient_sex, patient_age))
    UNION ALL
    FROM (SELECT 'drugs', * FROM drugs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (report_id, drug_name, role_cod))
    UNION ALL
    FROM (SELECT 'reactions', * FROM reactions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (report_id, pt))
    UNION ALL
    FROM (SELECT 'outcomes', * FROM outcomes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (report_id, outcome_code))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       100 * missing_count / row_count AS missing_pct, count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY table_name, column_name
