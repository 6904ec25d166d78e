SELECT *, max(severe_rate) OVER (ORDER BY report_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_severe_rate
FROM (
    SELECT year(receive_date) AS report_year, count(*) AS report_count, count(severe_outcome) AS cohort_count,
           avg(patient_age::DOUBLE) AS mean_age, avg(polypharmacy_count) AS mean_polypharmacy,
           avg(is_high_risk_drug) AS high_risk_rate, avg(severe_outcome) AS severe_rate
    FROM reports LEFT JOIN {{build_feature_matrix}} USING (report_id)
    WHERE receive_date IS NOT NULL
    GROUP BY 1
)
