SELECT pr_auc, baseline, pr_auc / nullif(baseline, 0) - 1 AS lift
FROM (
    SELECT coalesce(sum(area), 0) AS pr_auc, (SELECT avg(label) FROM {{labelled_scores}}) AS baseline
    FROM (
        SELECT (recall - lag(recall) OVER along) * (precision + lag(precision) OVER along) / 2 AS area
        FROM {{pr_curve}}
        WINDOW along AS (ORDER BY flagged)
    )
)
