SELECT (row_number() OVER (ORDER BY score DESC, report_id))::INT AS queue_rank, report_id, score, scored_at
FROM risk_scores
WHERE score BETWEEN 0 AND 1
QUALIFY queue_rank <= 100
