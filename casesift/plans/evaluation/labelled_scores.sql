-- The valid risk scores with their true label.
SELECT *, (report_id IN {{severe_ids}})::INT AS label FROM risk_scores WHERE score BETWEEN 0 AND 1
