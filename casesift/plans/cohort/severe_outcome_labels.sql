SELECT report_id, (report_id IN {{severe_ids}})::INT AS severe_outcome, count(DISTINCT outcome_code) AS outcome_count
FROM reports LEFT JOIN outcomes USING (report_id)
GROUP BY report_id
