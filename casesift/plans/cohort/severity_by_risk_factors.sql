SELECT coalesce(COLUMNS(['age_band', 'burden_band', 'high_risk', 'reporter']), 'ALL'),
       count(*) AS report_count, sum(severe_outcome)::BIGINT AS severe_count, avg(severe_outcome) AS severe_rate
FROM (
    SELECT CASE WHEN patient_age >= 65 THEN '65+' WHEN patient_age >= 18 THEN '18-64' ELSE '0-17' END AS age_band,
           CASE WHEN polypharmacy_count >= 10 THEN '10+' WHEN polypharmacy_count >= 5 THEN '5-9'
                WHEN polypharmacy_count >= 2 THEN '2-4' ELSE '0-1' END AS burden_band,
           is_high_risk_drug::VARCHAR AS high_risk,
           if(reporter_type IN ('1', '2', '3', '4', '5'), reporter_type, 'other') AS reporter,
           severe_outcome
    FROM {{build_feature_matrix}}
)
GROUP BY CUBE (age_band, burden_band, high_risk, reporter)
HAVING count(*) > 0
