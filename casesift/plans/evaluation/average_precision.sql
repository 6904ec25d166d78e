SELECT count(*) AS report_count, count(*) FILTER (label = 1) AS positives,
       coalesce(avg(share_above) FILTER (label = 1), 0) AS average_precision
FROM (SELECT label, avg(label) OVER (ORDER BY score DESC) AS share_above FROM {{labelled_scores}})
