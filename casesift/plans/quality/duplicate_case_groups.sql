WITH RECURSIVE pooled AS (
    SELECT report_id, receive_date, reporter_country, patient_sex, patient_age,
           array(SELECT drug_name FROM drugs d WHERE d.report_id = r.report_id) AS names,
           array(SELECT pt FROM reactions e WHERE e.report_id = r.report_id) AS terms
    FROM reports r JOIN {{clean_patients}} USING (report_id)
    UNION ALL
    SELECT filing_id::TEXT, receive_date, reporter_country, patient_sex, patient_age,
           [entry.drug_name FOR entry IN drugs], reactions
    FROM case_filings WHERE filing_id::TEXT NOT IN (SELECT report_id FROM reports)
), cases AS MATERIALIZED (
    SELECT report_id, receive_date, reporter_country, patient_sex, floor(patient_age) AS age,
           list_distinct([upper(trim(name, ' ')) FOR name IN names IF trim(name, ' ') <> '']) AS names,
           list_distinct([upper(trim(term, ' ')) FOR term IN terms IF trim(term, ' ') <> '']) AS terms
    FROM pooled WHERE patient_age BETWEEN 0 AND 120
), compared AS (
    SELECT x.report_id AS a, y.report_id AS b, len(x.names || x.terms || y.names || y.terms) AS sizes,
           len(list_intersect(x.names, y.names)) AS drugs, len(list_intersect(x.terms, y.terms)) AS reactions
    FROM cases x JOIN cases y USING (patient_sex, reporter_country)
    WHERE x.report_id <> y.report_id AND abs(x.age - y.age) <= 1 AND abs(x.receive_date - y.receive_date) <= 30
), links AS MATERIALIZED (
    SELECT a, b FROM compared
    WHERE least(drugs, reactions) > 0 AND drugs + reactions >= 4
      AND 3 * (drugs + reactions) >= 2 * (sizes - drugs - reactions)
), reached (member, other) AS (
    FROM links
    UNION
    SELECT member, b FROM reached JOIN links ON a = other
)
SELECT member AS report_id, first(other ORDER BY receive_date, other) AS case_id, count(*) AS group_size
FROM reached JOIN cases ON cases.report_id = other
GROUP BY member
