SELECT *, EXISTS (FROM {{watchlist_terms}} WHERE contains(drug, term)) AS on_watchlist,
       row_number() OVER (ORDER BY severe_rate DESC, report_count DESC, drug) AS severity_rank
FROM (
    SELECT drug, count(*) AS report_count, sum(severe)::BIGINT AS severe_count,
           count(*) FILTER (report_id IN (SELECT report_id FROM outcomes WHERE outcome_code = 'DE')) AS death_count,
           severe_count / report_count AS severe_rate
    FROM {{drug_mentions}}
    WHERE suspect
    GROUP BY drug
    HAVING count(*) >= 10
)
