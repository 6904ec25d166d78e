SELECT if(score = 1, 9, floor(score * 10))::INT AS score_bin, count(*) AS report_count, sum(label)::BIGINT AS positives,
       avg(score) AS mean_score, avg(label) AS severe_rate
FROM {{labelled_scores}}
GROUP BY 1
