WITH counts AS (
    SELECT report_year::INT AS report_year, feature,
           if(feature = 'patient_age', floor(amount / 10), least(amount, 10)) AS bin, count(*) AS reports
    FROM (UNPIVOT {{design_matrix}}
          ON COLUMNS(* EXCLUDE (report_id, report_year, label)) INTO NAME feature VALUE amount)
    WHERE report_year <> -1
    GROUP BY ALL
),
shares AS (
    SELECT report_year, feature, coalesce(counts.reports, 0) AS later, coalesce(previous.reports, 0) AS earlier,
           (later + 0.5) / sum(later + 0.5) OVER bins AS p, (earlier + 0.5) / sum(earlier + 0.5) OVER bins AS q
    FROM counts
    FULL JOIN (SELECT * REPLACE (report_year + 1 AS report_year) FROM counts) previous USING (report_year, feature, bin)
    WINDOW bins AS (PARTITION BY report_year, feature)
)
SELECT report_year, feature, sum(later)::BIGINT AS row_count, sum(earlier)::BIGINT AS previous_row_count,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY report_year, feature
HAVING row_count > 0 AND previous_row_count > 0
