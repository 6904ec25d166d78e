SELECT report_id, ages[-1] AS patient_age, sexes[1] AS patient_sex
FROM (
    SELECT report_id, list(patient_age ORDER BY patient_age) AS ages, list(DISTINCT patient_sex) AS sexes
    FROM patients
    WHERE COLUMNS(*) IS NOT NULL AND 0 <= patient_age AND patient_age <= 120
    GROUP BY ALL
)
WHERE len(sexes) = 1
