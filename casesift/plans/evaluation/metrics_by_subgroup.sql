SELECT dimension, group_value, count(*) AS report_count, sum(label)::BIGINT AS positives, avg(label) AS baseline,
       coalesce(avg(share_above) FILTER (label = 1), 0) AS average_precision,
       coalesce(avg((score > 0.5)::INT) FILTER (label = 1), 0) AS recall
FROM (
    SELECT *, avg(label) OVER (PARTITION BY dimension, group_value ORDER BY score DESC) AS share_above
    FROM (
        SELECT score, label, unnest(['report_year', 'reporter_type', 'reporter_country']) AS dimension,
               unnest([year(receive_date)::VARCHAR, reporter_type, reporter_country]) AS group_value
        FROM {{labelled_scores}} JOIN reports USING (report_id)
    )
)
GROUP BY dimension, group_value
