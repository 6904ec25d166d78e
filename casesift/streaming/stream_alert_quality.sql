SELECT date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start,
       count(*) AS report_count, count(*) FILTER (label = 1) AS positives, count(*) FILTER (score > 0.5) AS alerts,
       count(*) FILTER (label = 1 AND score > 0.5) AS true_alerts,
       coalesce(true_alerts / nullif(alerts, 0), 0) AS precision,
       coalesce(true_alerts / nullif(positives, 0), 0) AS recall
FROM {{labelled_scores}}
GROUP BY 1
