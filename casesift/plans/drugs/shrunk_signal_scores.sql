WITH pairs AS MATERIALIZED {{suspect_reactions}}, cells AS (
    SELECT drug, reaction, count(*) AS report_count,
           (SELECT count(DISTINCT report_id) FROM pairs WHERE drug = own.drug)
           * (SELECT count(DISTINCT report_id) FROM pairs WHERE reaction = own.reaction)
           / (SELECT count(DISTINCT report_id) FROM pairs) AS expected_count
    FROM pairs own GROUP BY drug, reaction HAVING count(*) >= 3
)
SELECT *, log2((report_count + 0.5) / (expected_count + 0.5)) AS information_component,
       information_component - 3.3 / sqrt(report_count + 0.5) - 2 / pow(report_count + 0.5, 1.5) AS lower_bound,
       lower_bound > 0 AS is_signal
FROM cells
