WITH curve AS {{pr_curve}}
SELECT target_recall_pct, threshold, flagged, flagged - true_positives AS false_alarms, precision, recall
FROM (SELECT *, unnest([50, 70, 80, 90, 95, 99]) AS target_recall_pct FROM curve)
WHERE true_positives > 0 AND 100 * true_positives >= target_recall_pct * (SELECT max(true_positives) FROM curve)
QUALIFY row_number() OVER (PARTITION BY target_recall_pct ORDER BY threshold DESC) = 1
