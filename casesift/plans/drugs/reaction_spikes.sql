WITH quarters AS (
    SELECT drug, reaction, date_trunc('quarter', receive_date)::DATE AS quarter_start, count(*) AS report_count
    FROM {{suspect_reactions}} JOIN reports USING (report_id)
    WHERE receive_date IS NOT NULL
    GROUP BY ALL
)
SELECT latest.*, coalesce(sum(earlier.report_count), 0)::BIGINT AS previous_year_count
FROM quarters latest
LEFT JOIN quarters earlier
       ON earlier.drug = latest.drug AND earlier.reaction = latest.reaction
      AND earlier.quarter_start < latest.quarter_start
      AND earlier.quarter_start >= latest.quarter_start - INTERVAL 1 YEAR
WHERE latest.report_count >= 3
GROUP BY latest.drug, latest.reaction, latest.quarter_start, latest.report_count
HAVING latest.report_count > previous_year_count
