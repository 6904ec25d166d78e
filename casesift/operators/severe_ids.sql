-- The ids that have a severe outcome.
SELECT DISTINCT report_id FROM outcomes WHERE outcome_code IN ('DE', 'LT', 'HO') AND report_id IS NOT NULL
