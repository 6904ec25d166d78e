-- Each delivery of the feed once, typed, with its drugs, reactions and outcome codes as lists.
SELECT *, {{date_of_text}} AS receive_date, {{age_of_text}} AS patient_age,
       list_has_any(codes, ['DE', 'LT', 'HO'])::INT AS severe_outcome,
       array(SELECT term FROM {{watchlist_terms}}
             WHERE len([1 FOR entry IN drug_list IF contains(upper(entry.medicinalproduct), term)]) > 0) AS terms
FROM (
    SELECT DISTINCT ON (delivery_id)
           delivery_id, arrived_at, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
           safetyreportid AS report_id, coalesce(safetyreportid <> 'UNKNOWN', false) AS usable,
           receivedate AS date_text, serious,
           primarysource.qualification AS reporter_type, primarysource.reportercountry AS reporter_country,
           patient.patientsex AS patient_sex, patient.patientonsetage AS age_text,
           [entry FOR entry IN coalesce(patient.drug, []) IF entry IS NOT NULL] AS drug_list,
           [entry FOR entry IN coalesce(patient.reaction, []) IF entry IS NOT NULL] AS reaction_list,
           [flag[2] FOR flag IN [[seriousnessdeath, 'DE'], [seriousnesslifethreatening, 'LT'],
                                 [seriousnesshospitalization, 'HO'], [seriousnessdisabling, 'DS'],
                                 [seriousnesscongenitalanomali, 'CA'], [seriousnessother, 'OT']]
            IF flag[1] = '1'] AS codes
    FROM report_feed
)
