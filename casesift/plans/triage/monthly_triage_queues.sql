SELECT month_start, country, (row_number() OVER (queue ORDER BY score DESC, report_id))::INT AS queue_rank,
       report_id, score, count(*) OVER queue AS group_size
FROM (
    SELECT date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start, reporter_country AS country, *
    FROM risk_scores JOIN reports USING (report_id)
    WHERE score BETWEEN 0 AND 1
)
WINDOW queue AS (PARTITION BY month_start, country)
QUALIFY queue_rank <= 5
