-- Cohort encounters numbered in each patient's timeline order.
SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS,
       CAST(row_number() OVER (PARTITION BY PATIENT ORDER BY START ASC NULLS LAST, Id ASC) AS INTEGER) AS rank_in_patient
FROM encounters
WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL
