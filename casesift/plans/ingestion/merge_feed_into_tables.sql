WITH latest AS (
    SELECT * FROM {{feed_deliveries}}
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, delivery_id DESC) = 1
)
SELECT report_id, if(report_id IN (SELECT report_id FROM reports), 'updated', 'inserted') AS action,
       receive_date, serious, reporter_type, reporter_country,
       1::BIGINT AS patient_rows, len(drug_list) AS drug_rows, len(reaction_list) AS reaction_rows,
       len(codes) AS outcome_rows
FROM latest
UNION ALL
SELECT report_id, 'kept', receive_date, serious, reporter_type, reporter_country,
       (SELECT count(*) FROM patients child WHERE child.report_id = reports.report_id),
       (SELECT count(*) FROM drugs child WHERE child.report_id = reports.report_id),
       (SELECT count(*) FROM reactions child WHERE child.report_id = reports.report_id),
       (SELECT count(*) FROM outcomes child WHERE child.report_id = reports.report_id)
FROM reports ANTI JOIN latest USING (report_id)
