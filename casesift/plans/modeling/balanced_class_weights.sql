WITH classes AS (
    SELECT severe_outcome AS label, count(*) AS cohort_rows, sum(count(*)) OVER () AS total, (total + 4) // 5 AS places
    FROM {{build_feature_matrix}}
    GROUP BY severe_outcome
),
quotas AS (
    SELECT label, cohort_rows, places * cohort_rows // total AS certain, places - sum(certain) OVER () AS spare,
           row_number() OVER (ORDER BY places * cohort_rows % total DESC, label) AS claim
    FROM classes
)
SELECT label, cohort_rows, (cohort_rows - certain - (claim <= spare)::INT)::BIGINT AS train_rows,
       sum(train_rows) OVER () / (2 * train_rows) AS weight
FROM quotas
WHERE train_rows > 0
