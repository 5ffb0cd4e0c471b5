-- Condition and medication rows dated on or before each admission.
WITH cohort AS (SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS FROM encounters WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL),
labelled AS (
  SELECT c.*, lead(START) OVER w AS NEXT_ADMISSION, lead(Id) OVER w AS next_id
  FROM cohort c WINDOW w AS (PARTITION BY PATIENT ORDER BY START ASC NULLS LAST, Id ASC)
), gaps AS (
  SELECT *, epoch_us(NEXT_ADMISSION) - epoch_us(STOP) AS gap_us FROM labelled
), days AS (
  SELECT *, CAST((gap_us - (((gap_us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS BIGINT) AS DAYS_TO_NEXT,
         next_id IS NULL AS is_last
  FROM gaps
), idx AS (
  SELECT *, COALESCE(DAYS_TO_NEXT BETWEEN 1 AND 30, false) AS READMITTED_30 FROM days WHERE NOT is_last
), t AS (
  SELECT i.Id,
    (SELECT COUNT(*) FROM conditions d WHERE d.PATIENT = i.PATIENT AND CAST(d.START AS TIMESTAMP) <= i.START) AS CONDITIONS_AS_OF,
    (SELECT COUNT(*) FROM medications m WHERE m.PATIENT = i.PATIENT AND m.START <= i.START) AS MEDICATIONS_AS_OF
  FROM idx i
)
SELECT Id, CONDITIONS_AS_OF, MEDICATIONS_AS_OF, CAST(MEDICATIONS_AS_OF >= 5 AS INTEGER) AS POLYPHARMACY_AS_OF FROM t
