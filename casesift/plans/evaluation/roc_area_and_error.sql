-- A row's midrank among all rows, less that within its class, counts the rows of the other class below it.
WITH placed AS (
    SELECT label,
           (rank() OVER (ORDER BY score) + count(*) OVER (PARTITION BY score) / 2
            - rank() OVER (PARTITION BY label ORDER BY score) - count(*) OVER (PARTITION BY label, score) / 2)
           / nullif(count(*) OVER () - count(*) OVER (PARTITION BY label), 0) AS share
    FROM {{labelled_scores}}
)
SELECT count(*) AS report_count, count(*) FILTER (label = 1) AS positives, avg(share) FILTER (label = 1) AS roc_auc,
       sqrt(var_samp(share) FILTER (label = 1) / positives
            + var_samp(share) FILTER (label = 0) / (report_count - positives)) AS standard_error
FROM placed
