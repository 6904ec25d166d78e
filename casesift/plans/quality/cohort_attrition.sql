-- NaN is recognised by its text: DuckDB answers isnan from Parquet statistics, which leave NaN out.
SELECT reason, count(*) AS report_count, sum(severe)::BIGINT AS severe_count, avg(severe) AS severe_rate
FROM (
    SELECT CASE WHEN count(patients.report_id) = 0 THEN 'no_patient'
                WHEN count(patient_sex) FILTER (patient_age::VARCHAR <> 'nan') = 0 THEN 'missing_values'
                ELSE CASE count(DISTINCT patient_sex) FILTER (patient_age BETWEEN 0 AND 120)
                     WHEN 0 THEN 'age_out_of_range' WHEN 1 THEN 'included' ELSE 'sex_conflict' END
           END AS reason,
           (reports.report_id IN {{severe_ids}})::INT AS severe
    FROM reports LEFT JOIN patients ON patients.report_id = reports.report_id
    GROUP BY reports.report_id
)
GROUP BY reason
