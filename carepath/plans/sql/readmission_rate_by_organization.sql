-- Index admissions, readmissions, patients and rate per facility.
WITH cohort AS (
  SELECT Id, PATIENT, START, STOP, ORGANIZATION FROM encounters
  WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL
), labelled AS (
  SELECT c.*, lead(START) OVER w AS nxt, lead(Id) OVER w AS next_id
  FROM cohort c WINDOW w AS (PARTITION BY PATIENT ORDER BY START ASC NULLS LAST, Id ASC)
), idx AS (
  SELECT *, epoch_us(nxt) - epoch_us(STOP) AS gap_us FROM labelled WHERE next_id IS NOT NULL
), lab AS (
  SELECT *, COALESCE((gap_us - (((gap_us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 BETWEEN 1 AND 30, false) AS y FROM idx
)
SELECT ORGANIZATION, COUNT(*) AS index_admissions, COUNT(*) FILTER (WHERE y) AS readmissions,
       COUNT(DISTINCT PATIENT) AS patients, CAST(COUNT(*) FILTER (WHERE y) AS DOUBLE) / COUNT(*) AS rate
FROM lab GROUP BY ORGANIZATION
