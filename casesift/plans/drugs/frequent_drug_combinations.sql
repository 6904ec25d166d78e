WITH RECURSIVE mentions AS {{drug_mentions}},
support AS (SELECT greatest(5, ceil(count(*) / 1000)) FROM reports),
occurrences AS (
    SELECT report_id, severe, [drug] AS drug_set
    FROM mentions
    QUALIFY count(*) OVER (PARTITION BY drug) >= (FROM support)
    UNION ALL
    SELECT report_id, mentions.severe, list_append(drug_set, drug)
    FROM occurrences JOIN mentions USING (report_id)
    WHERE drug > drug_set[-1]
    QUALIFY count(*) OVER (PARTITION BY drug_set, drug) >= (FROM support)
)
SELECT drug_set, len(drug_set)::INT AS set_size, count(*) AS report_count, sum(severe)::BIGINT AS severe_count
FROM occurrences
WHERE len(drug_set) > 1
GROUP BY drug_set
