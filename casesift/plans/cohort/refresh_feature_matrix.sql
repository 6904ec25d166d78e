WITH latest AS (
    SELECT report_id, delivery_id FROM {{feed_deliveries}} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, delivery_id DESC) = 1
), earlier AS {{build_feature_matrix}}, refreshed AS (
    FROM earlier ANTI JOIN latest USING (report_id)
    UNION ALL
    SELECT * EXCLUDE (delivery_id, arrived_at) FROM {{stream_features_on_arrival}} SEMI JOIN latest USING (delivery_id)
), changes AS (
    SELECT 'added' AS change, * FROM refreshed ANTI JOIN earlier USING (report_id)
    UNION ALL
    SELECT 'removed', * FROM earlier ANTI JOIN refreshed USING (report_id)
    UNION ALL
    SELECT 'changed', * FROM (FROM refreshed EXCEPT FROM earlier) SEMI JOIN earlier USING (report_id)
    UNION ALL
    SELECT 'unchanged', * FROM (FROM refreshed INTERSECT FROM earlier)
)
SELECT report_id, * EXCLUDE (report_id) FROM changes
