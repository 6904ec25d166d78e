WITH pairs AS MATERIALIZED (
    SELECT report_id, drug, reaction, patient_sex IN ('1', 'M') AS is_male
    FROM {{suspect_reactions}} JOIN {{clean_patients}} USING (report_id) WHERE patient_sex IN ('1', 'M', '2', 'F')
), counted AS (
    SELECT drug, reaction, count(*) FILTER (NOT is_male) AS female_count, count(*) FILTER (is_male) AS male_count
    FROM pairs GROUP BY ALL HAVING count(*) >= 3
), exposed AS (
    SELECT drug, count(DISTINCT report_id) FILTER (NOT is_male) AS female_reports,
           count(DISTINCT report_id) FILTER (is_male) AS male_reports
    FROM pairs GROUP BY ALL HAVING count(DISTINCT is_male) = 2
), cells AS (
    SELECT *, female_count + 5e-1 AS a, female_reports - female_count + 5e-1 AS b,
           male_count + 5e-1 AS c, male_reports - male_count + 5e-1 AS d
    FROM counted JOIN exposed USING (drug)
)
SELECT * EXCLUDE (a, b, c, d), a * d / (b * c) AS odds_ratio,
       exp(ln(odds_ratio) - 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS lower_bound,
       exp(ln(odds_ratio) + 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS upper_bound
FROM cells
