WITH versions AS (
    SELECT report_id, 'stored' AS origin, NULL::BIGINT AS delivery_id, to_timestamp(epoch(receive_date)) AS moment,
           report_id IN {{severe_ids}} AS severe
    FROM reports
    UNION ALL
    SELECT report_id, 'feed', delivery_id, to_timestamp(0) + to_microseconds(epoch_us(arrived_at)), severe_outcome = 1
    FROM {{feed_deliveries}} WHERE usable
), compared AS (
    SELECT *, NOT lag(severe) OVER history AND severe AS is_upgrade,
           (list({'origin': origin, 'moment': moment}) FILTER (NOT severe) OVER history)[1] AS mild,
           last_value(severe) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS still_severe
    FROM versions
    WINDOW history AS (PARTITION BY report_id ORDER BY origin DESC, moment, delivery_id)
)
SELECT report_id, delivery_id, moment AS upgraded_at, mild.origin, mild.moment AS not_severe_since,
       (epoch_us(moment) - epoch_us(mild.moment)) / 86400e6 AS days_to_upgrade, still_severe
FROM compared
WHERE is_upgrade
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY moment, delivery_id) = 1
