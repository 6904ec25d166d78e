SELECT term, window_start, count(*) AS delivery_count, sum(severe_outcome)::BIGINT AS severe_count
FROM (
    SELECT term, severe_outcome, arrival_day - unnest(range(7))::INT AS window_start
    FROM (SELECT unnest(terms) AS term, severe_outcome, arrival_day FROM {{feed_deliveries}} WHERE usable)
)
GROUP BY term, window_start
