-- Latest numeric laboratory values on or before each index admission.
WITH cohort AS (
  SELECT Id, PATIENT, START, lead(Id) OVER (PARTITION BY PATIENT ORDER BY START ASC NULLS LAST, Id ASC) AS next_id
  FROM encounters WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL
), readings AS (
  SELECT PATIENT, DATE, CODE, TRY_CAST(trim(VALUE) AS DOUBLE) AS number FROM observations
  WHERE regexp_full_match(trim(VALUE), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE))
), latest AS (
  SELECT c.Id, r.CODE, arg_max(r.number, (r.DATE, r.number)) AS number
  FROM cohort c JOIN readings r ON r.PATIENT = c.PATIENT AND r.DATE <= c.START GROUP BY c.Id, r.CODE
)
SELECT c.Id, max(number) FILTER (WHERE CODE = 'Q6210-4') AS GLUCOSE, max(number) FILTER (WHERE CODE = 'Q6225-5') AS HBA1C,
       max(number) FILTER (WHERE CODE = 'Q6240-3') AS CREATININE, max(number) FILTER (WHERE CODE = 'Q6255-1') AS POTASSIUM
FROM cohort c LEFT JOIN latest l ON l.Id = c.Id WHERE c.next_id IS NOT NULL GROUP BY c.Id
