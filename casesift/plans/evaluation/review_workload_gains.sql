WITH queue AS (SELECT label, row_number() OVER (ORDER BY score DESC, report_id) AS place FROM {{labelled_scores}}),
tenths AS (SELECT range::INT AS decile, ((SELECT count(*) FROM queue) * range + 9) // 10 AS reviewed FROM range(1, 11))
SELECT decile, reviewed, count(*) FILTER (label = 1) AS severe_found,
       coalesce(severe_found / nullif((SELECT sum(label) FROM queue), 0), 0) AS recall,
       coalesce(severe_found / nullif(reviewed, 0), 0) AS precision
FROM tenths LEFT JOIN queue ON place <= reviewed
GROUP BY decile, reviewed
