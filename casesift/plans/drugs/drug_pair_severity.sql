WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY drug) AS all_reports, sum(severe) OVER (PARTITION BY drug) AS all_severe
    FROM {{drug_mentions}}
)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS report_count, sum(a.severe)::BIGINT AS severe_count,
       severe_count / report_count AS severe_rate,
       (a.all_severe - severe_count) / nullif(a.all_reports - report_count, 0) AS a_only_rate,
       (b.all_severe - severe_count) / nullif(b.all_reports - report_count, 0) AS b_only_rate
FROM mentions a JOIN mentions b ON a.report_id = b.report_id AND a.drug < b.drug
WHERE a.all_reports >= 10 AND b.all_reports >= 10
GROUP BY a.drug, a.all_reports, a.all_severe, b.drug, b.all_reports, b.all_severe
HAVING count(*) >= 10
