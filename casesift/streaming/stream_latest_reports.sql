SELECT report_id, delivery_id, arrived_at, serious, len(drug_list)::INT AS drug_entries, severe_outcome,
       count(*) OVER report AS delivery_count, min(arrived_at) OVER report AS first_arrived_at
FROM {{feed_deliveries}}
WHERE usable
WINDOW report AS (PARTITION BY report_id)
QUALIFY row_number() OVER (report ORDER BY arrived_at DESC, delivery_id DESC) = 1
