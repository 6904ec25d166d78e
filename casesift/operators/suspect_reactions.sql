-- Each pair of suspect drug and reaction of each stored report once.
SELECT DISTINCT report_id, drug, upper(trim(pt, ' ')) AS reaction
FROM {{drug_mentions}} JOIN reactions USING (report_id)
WHERE suspect AND trim(pt, ' ') <> ''
