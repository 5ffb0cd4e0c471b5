-- Index admissions carrying each keyword at admission and their readmissions.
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
), kw AS (SELECT unnest(['diabetes', 'heart failure', 'myocardial infarction', 'kidney', 'chronic obstructive', 'hypertension', 'stroke']) AS keyword),
hits AS (
  SELECT DISTINCT kw.keyword, i.Id, i.READMITTED_30
  FROM idx i
  JOIN conditions d ON d.PATIENT = i.PATIENT AND CAST(d.START AS TIMESTAMP) <= i.START
  JOIN kw ON contains(lower(d.DESCRIPTION), kw.keyword)
)
SELECT kw.keyword, COUNT(h.keyword) AS index_admissions,
       COUNT(h.keyword) FILTER (WHERE h.READMITTED_30) AS readmissions,
       CAST(COUNT(h.keyword) FILTER (WHERE h.READMITTED_30) AS DOUBLE) / NULLIF(COUNT(h.keyword), 0) AS rate
FROM kw LEFT JOIN hits h ON h.keyword = kw.keyword GROUP BY kw.keyword
