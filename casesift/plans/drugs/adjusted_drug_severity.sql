WITH cohort AS (
    SELECT report_id, severe_outcome,
           (patient_age >= 18, patient_age >= 65, is_male,
            polypharmacy_count >= 2, polypharmacy_count >= 5, polypharmacy_count >= 10) AS stratum,
           count(*) OVER (PARTITION BY stratum) AS size, sum(severe_outcome) OVER (PARTITION BY stratum) AS cases
    FROM {{modeling_dataset}}
),
cells AS (
    SELECT drug, size, count(*) FILTER (severe_outcome = 1) AS a, count(*) FILTER (severe_outcome = 0) AS b,
           cases - a AS c, size - cases - b AS d
    FROM {{drug_mentions}} JOIN cohort USING (report_id)
    WHERE suspect
    GROUP BY drug, stratum, size, cases
)
SELECT drug, sum(a + b)::BIGINT AS report_count, sum(a)::BIGINT AS severe_count,
       sum(a * d / size) / nullif(sum(b * c / size), 0) AS adjusted_odds_ratio,
       sum(a) * ((SELECT sum(1 - severe_outcome) FROM cohort) - sum(b))
           / nullif(sum(b) * ((SELECT sum(severe_outcome) FROM cohort) - sum(a)), 0) AS crude_odds_ratio
FROM cells
GROUP BY drug
HAVING report_count >= 10
