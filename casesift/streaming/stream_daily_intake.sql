SELECT arrival_day, count(*) AS delivery_count, count(*) FILTER (NOT usable) AS rejected_count,
       count(*) FILTER (usable AND severe_outcome = 1) AS severe_count,
       count(*) FILTER (usable AND receive_date IS NULL) AS undated_count,
       count(*) FILTER (usable AND arrival_day - receive_date > 30) AS delayed_count
FROM {{feed_deliveries}}
GROUP BY arrival_day
