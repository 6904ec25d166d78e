WITH predictions AS (SELECT label, (score > 0.5)::INT AS prediction FROM {{labelled_scores}}),
classes AS (
    SELECT class::VARCHAR AS row_name,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support
    FROM (VALUES (0), (1)) AS both_classes(class) LEFT JOIN predictions ON class IN (label, prediction)
    GROUP BY class
)
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((label = prediction)::INT), 0), count(*) FROM predictions
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', coalesce(sum(COLUMNS(['precision', 'recall', 'f1']) * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT
FROM classes
