-- Every two diagnoses known together at an index admission, with the readmission rates of both and of each.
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
), known AS (
  SELECT DISTINCT i.Id, i.READMITTED_30, d.CODE FROM idx i
  JOIN conditions d ON d.PATIENT = i.PATIENT AND CAST(d.START AS TIMESTAMP) <= i.START
), single AS (
  SELECT CODE, avg(CAST(READMITTED_30 AS INTEGER)) AS rate FROM known GROUP BY CODE
), pairs AS (
  SELECT a.CODE AS CODE_A, b.CODE AS CODE_B, count(*) AS admissions, count(*) FILTER (WHERE a.READMITTED_30) AS readmissions
  FROM known a JOIN known b ON a.Id = b.Id AND a.CODE < b.CODE GROUP BY ALL
)
SELECT CODE_A, CODE_B, admissions, readmissions, readmissions / admissions AS rate, sa.rate AS rate_a, sb.rate AS rate_b
FROM pairs JOIN single sa ON sa.CODE = CODE_A JOIN single sb ON sb.CODE = CODE_B
