SELECT count(*) AS row_count, 10 AS column_count,
       100 * avg(severe_outcome) AS severe_pct, 100 * avg(is_high_risk_drug) AS high_risk_pct,
       row_count > 0 AS can_export, row_count > 100 AS can_chart, row_count > 500 AS can_train
FROM {{build_feature_matrix}}
