WITH queue AS (
    SELECT (row_number() OVER (ORDER BY score DESC, report_id))::INT AS queue_rank,
           report_id, score, receive_date, reporter_country
    FROM risk_scores JOIN reports USING (report_id)
    WHERE score BETWEEN 0 AND 1
    QUALIFY queue_rank <= 100
)
SELECT *,
       array(SELECT DISTINCT drug_name FROM drugs
             WHERE drugs.report_id = queue.report_id AND role_cod = 'PS' AND drug_name IS NOT NULL
             ORDER BY drug_name) AS suspect_drugs,
       array(SELECT DISTINCT pt FROM reactions
             WHERE reactions.report_id = queue.report_id AND pt IS NOT NULL
             ORDER BY pt) AS reaction_terms
FROM queue
