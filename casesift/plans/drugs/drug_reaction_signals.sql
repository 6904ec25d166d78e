WITH pairs AS {{suspect_reactions}},
cells AS (
    SELECT *, drug_reports - a AS b, reaction_reports - a AS c,
           (SELECT count(DISTINCT report_id) FROM pairs) - drug_reports - reaction_reports + a AS d
    FROM (SELECT drug, reaction, count(*) AS a FROM pairs GROUP BY ALL)
    JOIN (SELECT drug, count(DISTINCT report_id) AS drug_reports FROM pairs GROUP BY ALL) USING (drug)
    JOIN (SELECT reaction, count(DISTINCT report_id) AS reaction_reports FROM pairs GROUP BY ALL) USING (reaction)
)
SELECT drug, reaction, a AS report_count, drug_reports, reaction_reports,
       (a / (a + b)) / (nullif(c, 0) / (c + d)) AS reporting_ratio, a * d / nullif(b * c, 0) AS odds_ratio
FROM cells
WHERE a >= 3
