SELECT drug, reaction, (row_number() OVER (PARTITION BY drug ORDER BY count(*) DESC, reaction))::INT AS reaction_rank,
       count(*) AS report_count, count(*) / drug_reports AS report_share
FROM {{suspect_reactions}}
JOIN (SELECT drug, count(*) AS drug_reports FROM {{drug_mentions}} WHERE suspect GROUP BY drug) USING (drug)
GROUP BY drug, reaction, drug_reports
QUALIFY reaction_rank <= 5
