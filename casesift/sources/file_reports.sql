-- One row per report of the staged files, with its drugs, reactions and outcome codes as lists.
SELECT path, report_index,
       report ->> 'safetyreportid' AS report_id,
       report ->> 'receivedate' AS date_text,
       report ->> 'serious' AS serious,
       report ->> '$.primarysource.qualification' AS reporter_type,
       report ->> '$.primarysource.reportercountry' AS reporter_country,
       report ->> '$.patient.patientsex' AS patient_sex,
       report ->> '$.patient.patientonsetage' AS age_text,
       [{'medicinalproduct': entry ->> 'medicinalproduct', 'drugcharacterization': entry ->> 'drugcharacterization'}
        FOR entry IN if(json_type(drug) = 'ARRAY', json_extract(drug, '$[*]'), [drug])
        IF json_type(entry) <> 'NULL'] AS drug_list,
       [{'reactionmeddrapt': entry ->> 'reactionmeddrapt'}
        FOR entry IN if(json_type(reaction) = 'ARRAY', json_extract(reaction, '$[*]'), [reaction])
        IF json_type(entry) <> 'NULL'] AS reaction_list,
       [flag[2] FOR flag IN [['death', 'DE'], ['lifethreatening', 'LT'], ['hospitalization', 'HO'],
                             ['disabling', 'DS'], ['congenitalanomali', 'CA'], ['other', 'OT']]
        IF json_extract_string(report, 'seriousness' || flag[1]) = '1'] AS codes
FROM (
    SELECT *, json_extract(report, '$.patient.drug') AS drug, json_extract(report, '$.patient.reaction') AS reaction
    FROM (
        SELECT path, (generate_subscripts(results, 1) - 1)::INT AS report_index, unnest(results) AS report
        FROM {{parsed_report_files}}
    )
)
