-- Length of stay and calendar features of each index admission.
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
), g AS (SELECT Id, START, epoch_us(STOP) - epoch_us(START) AS us FROM idx)
SELECT Id, CAST((us - (((us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS BIGINT) AS LENGTH_OF_STAY,
       CAST((dayofweek(START) + 6) % 7 AS INTEGER) AS DAY_OF_WEEK,
       CAST(month(START) AS INTEGER) AS MONTH,
       CASE WHEN (dayofweek(START) + 6) % 7 IN (5, 6) THEN 1 ELSE 0 END AS IS_WEEKEND
FROM g
