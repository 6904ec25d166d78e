SELECT unnest(['patient_age', 'polypharmacy_count', 'primary_suspect_count']) AS feature,
       unnest([avg(patient_age::DOUBLE), avg(polypharmacy_count), avg(primary_suspect_count)]) AS mean,
       unnest([stddev(patient_age::DOUBLE), stddev(polypharmacy_count), stddev(primary_suspect_count)]) AS std,
       100 - 100 * unnest([count(patient_age), count(polypharmacy_count), count(primary_suspect_count)])
           / nullif(count(*), 0) AS missing_pct
FROM {{build_feature_matrix}}
