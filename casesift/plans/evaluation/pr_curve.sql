SELECT DISTINCT score AS threshold, count(*) OVER above AS flagged, (sum(label) OVER above)::BIGINT AS true_positives,
       avg(label) OVER above AS precision, coalesce(true_positives / nullif(sum(label) OVER (), 0), 0) AS recall
FROM {{labelled_scores}}
WINDOW above AS (ORDER BY score DESC)
UNION ALL
SELECT NULL, 0, 0, 1, 0
