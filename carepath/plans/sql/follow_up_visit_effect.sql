-- Readmission rate with and without a clinic visit in the week after discharge, by high-risk conditions.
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
), kw AS (SELECT unnest(['diabetes', 'heart failure', 'myocardial infarction', 'kidney', 'chronic obstructive', 'hypertension', 'stroke']) AS keyword), marked AS (
  SELECT i.READMITTED_30, CAST((SELECT COUNT(*) FROM kw WHERE EXISTS (
    SELECT 1 FROM conditions d WHERE d.PATIENT = i.PATIENT AND CAST(d.START AS TIMESTAMP) <= i.START
      AND contains(lower(d.DESCRIPTION), kw.keyword))) AS INTEGER) AS HIGH_RISK_CONDITIONS,
         EXISTS (SELECT 1 FROM encounters v WHERE v.PATIENT = i.PATIENT AND v.ENCOUNTERCLASS IN ('wellness', 'ambulatory', 'outpatient')
                 AND v.START >= i.STOP AND v.START < i.STOP + INTERVAL 168 HOUR) AS followed_up
  FROM idx i WHERE i.DAYS_TO_NEXT >= 7
)
SELECT HIGH_RISK_CONDITIONS, followed_up, count(*) AS admissions, count(*) FILTER (WHERE READMITTED_30) AS readmissions,
       count(*) FILTER (WHERE READMITTED_30) / count(*) AS rate
FROM marked GROUP BY ALL
