WITH pairs AS MATERIALIZED (
    SELECT report_id, drug, reaction,
           CASE WHEN patient_sex IN ('1', 'M') THEN 'male' WHEN patient_sex IN ('2', 'F') THEN 'female' ELSE '' END
           || CASE WHEN patient_age < 18 THEN 0 WHEN patient_age < 45 THEN 18 WHEN patient_age < 65 THEN 45
                   WHEN patient_age >= 65 THEN 65 ELSE -1 END AS stratum
    FROM {{suspect_reactions}} LEFT JOIN {{clean_patients}} USING (report_id)
), cells AS (
    SELECT drug, reaction, report_count, sum(with_drug * with_reaction / all_reports) AS expected_count
    FROM (SELECT drug, reaction, count(*) AS report_count FROM pairs GROUP BY ALL HAVING count(*) >= 3)
    JOIN (SELECT drug, stratum, count(DISTINCT report_id) AS with_drug FROM pairs GROUP BY ALL) USING (drug)
    JOIN (SELECT reaction, stratum, count(DISTINCT report_id) AS with_reaction FROM pairs GROUP BY ALL)
        USING (reaction, stratum)
    JOIN (SELECT stratum, count(DISTINCT report_id) AS all_reports FROM pairs GROUP BY ALL) USING (stratum)
    GROUP BY ALL
)
SELECT *, log2((report_count + 0.5) / (expected_count + 0.5)) AS information_component,
       information_component - 3.3 / sqrt(report_count + 0.5) - 2 / pow(report_count + 0.5, 1.5) AS lower_bound,
       lower_bound > 0 AS is_signal
FROM cells
