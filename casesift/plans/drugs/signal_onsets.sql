WITH pairs AS MATERIALIZED (
    SELECT report_id, drug, reaction, date_trunc('quarter', reports.receive_date)::DATE AS quarter_start
    FROM {{suspect_reactions}} JOIN reports USING (report_id) WHERE reports.receive_date IS NOT NULL
), counted AS (
    SELECT DISTINCT drug, reaction, quarter_start,
           count(*) OVER (PARTITION BY drug, reaction ORDER BY quarter_start) AS report_count,
           count(*) OVER (PARTITION BY drug, reaction) AS total_count
    FROM pairs QUALIFY report_count >= 3
), cells AS (
    SELECT *, (SELECT count(DISTINCT report_id) FROM pairs WHERE drug = c.drug AND quarter_start <= c.quarter_start)
           * (SELECT count(DISTINCT report_id) FROM pairs
              WHERE reaction = c.reaction AND quarter_start <= c.quarter_start)
           / (SELECT count(DISTINCT report_id) FROM pairs WHERE quarter_start <= c.quarter_start) AS expected_count
    FROM counted c
)
SELECT drug, reaction, quarter_start, report_count, expected_count,
       log2((report_count + 0.5) / (expected_count + 0.5))
       - 3.3 / sqrt(report_count + 0.5) - 2 / pow(report_count + 0.5, 1.5) AS lower_bound,
       total_count - report_count AS later_count
FROM cells
WHERE lower_bound > 0
QUALIFY quarter_start = min(quarter_start) OVER (PARTITION BY drug, reaction)
