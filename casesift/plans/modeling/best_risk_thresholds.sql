WITH sides AS (
    SELECT DISTINCT feature, threshold,
           count(*) OVER low AS low_rows, sum(label) OVER low AS low_severe,
           count(*) OVER whole - low_rows AS high_rows, sum(label) OVER whole - low_severe AS high_severe
    FROM (UNPIVOT {{design_matrix}} ON COLUMNS(* EXCLUDE (report_id, label)) INTO NAME feature VALUE threshold)
    WINDOW whole AS (PARTITION BY feature), low AS (PARTITION BY feature ORDER BY threshold)
)
SELECT feature, threshold, low_rows, high_rows,
       low_severe / low_rows AS low_severe_rate, high_severe / high_rows AS high_severe_rate
FROM sides
WHERE high_rows > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY feature
    ORDER BY (low_severe * (low_rows - low_severe) * high_rows + high_severe * (high_rows - high_severe) * low_rows)
             / (low_rows * high_rows), threshold
)
