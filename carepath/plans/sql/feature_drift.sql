-- Distance of each feature's distribution in every year from 2023 on to all admissions before.
WITH cohort AS (
  SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS FROM encounters
  WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL
), labelled AS (
  SELECT c.*, lead(START) OVER w AS NEXT_ADMISSION, lead(Id) OVER w AS next_id
  FROM cohort c WINDOW w AS (PARTITION BY PATIENT ORDER BY START ASC NULLS LAST, Id ASC)
), gaps AS (
  SELECT *, epoch_us(NEXT_ADMISSION) - epoch_us(STOP) AS gap_us FROM labelled WHERE next_id IS NOT NULL
), idx AS (
  SELECT *, COALESCE((gap_us - (((gap_us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 BETWEEN 1 AND 30, false) AS READMITTED_30 FROM gaps
), kw AS (
  SELECT unnest(['diabetes', 'heart failure', 'myocardial infarction', 'kidney', 'chronic obstructive', 'hypertension', 'stroke']) AS keyword
), base AS (
  SELECT i.Id, i.PATIENT, i.START, i.STOP, i.READMITTED_30, p.BIRTHDATE, p.GENDER, p.RACE, p.ETHNICITY,
         epoch_us(i.START) - epoch_us(CAST(p.BIRTHDATE AS TIMESTAMP)) AS age_us,
         epoch_us(i.STOP) - epoch_us(i.START) AS stay_us,
         (dayofweek(i.START) + 6) % 7 AS dow
  FROM idx i LEFT JOIN patients p ON i.PATIENT = p.Id
), feat AS (
  SELECT b.*,
    CAST((age_us - (((age_us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS DOUBLE) / 365.25 AS age_years,
    CAST((stay_us - (((stay_us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS BIGINT) AS stay_days,
    (SELECT COUNT(*) FROM cohort c WHERE c.PATIENT = b.PATIENT AND c.START < b.START AND c.START >= b.START - INTERVAL 30 DAY) AS p30,
    (SELECT COUNT(*) FROM cohort c WHERE c.PATIENT = b.PATIENT AND c.START < b.START AND c.START >= b.START - INTERVAL 90 DAY) AS p90,
    (SELECT COUNT(*) FROM cohort c WHERE c.PATIENT = b.PATIENT AND c.START < b.START AND c.START >= b.START - INTERVAL 180 DAY) AS p180,
    (SELECT COUNT(*) FROM cohort c WHERE c.PATIENT = b.PATIENT AND c.START < b.START AND c.START >= b.START - INTERVAL 365 DAY) AS p365,
    (SELECT COUNT(*) FROM kw WHERE EXISTS (SELECT 1 FROM conditions d WHERE d.PATIENT = b.PATIENT
        AND CAST(d.START AS TIMESTAMP) <= b.START AND contains(lower(d.DESCRIPTION), kw.keyword))) AS hr,
    (SELECT COUNT(*) FROM conditions d WHERE d.PATIENT = b.PATIENT AND CAST(d.START AS TIMESTAMP) <= b.START) AS tc,
    (SELECT COUNT(*) FROM medications m WHERE m.PATIENT = b.PATIENT AND m.START <= b.START) AS tm,
    (SELECT COUNT(*) FROM procedures x WHERE x.ENCOUNTER = b.Id) AS np
  FROM base b
), features AS (
  SELECT START, CASE WHEN START >= TIMESTAMP '2023-01-01' THEN year(START) END AS year,
  COALESCE(age_years, 0.0) AS AGE_AT_ADMISSION,
  COALESCE(stay_days, 0) AS LENGTH_OF_STAY,
  p30 AS PRIOR_ADMITS_30, p90 AS PRIOR_ADMITS_90, p180 AS PRIOR_ADMITS_180, p365 AS PRIOR_ADMITS_365,
  CAST(hr AS INTEGER) AS HIGH_RISK_CONDITIONS, tc AS TOTAL_CONDITIONS, tm AS TOTAL_MEDICATIONS,
  CAST(tm >= 5 AS INTEGER) AS POLYPHARMACY, np AS NUM_PROCEDURES,
  CAST(COALESCE(dow, 0) AS INTEGER) AS DAY_OF_WEEK, CAST(COALESCE(month(START), 0) AS INTEGER) AS MONTH,
  CASE WHEN dow IN (5, 6) THEN 1 ELSE 0 END AS IS_WEEKEND,
  GENDER, RACE, ETHNICITY, CAST(READMITTED_30 AS INTEGER) AS READMITTED_30
  FROM feat WHERE START IS NOT NULL
), numbers AS (
  UNPIVOT (SELECT year,
    CAST(AGE_AT_ADMISSION AS DOUBLE) AS AGE_AT_ADMISSION, CAST(LENGTH_OF_STAY AS DOUBLE) AS LENGTH_OF_STAY, CAST(PRIOR_ADMITS_30 AS DOUBLE) AS PRIOR_ADMITS_30,
    CAST(PRIOR_ADMITS_90 AS DOUBLE) AS PRIOR_ADMITS_90, CAST(PRIOR_ADMITS_180 AS DOUBLE) AS PRIOR_ADMITS_180, CAST(PRIOR_ADMITS_365 AS DOUBLE) AS PRIOR_ADMITS_365,
    CAST(HIGH_RISK_CONDITIONS AS DOUBLE) AS HIGH_RISK_CONDITIONS, CAST(TOTAL_CONDITIONS AS DOUBLE) AS TOTAL_CONDITIONS, CAST(TOTAL_MEDICATIONS AS DOUBLE) AS TOTAL_MEDICATIONS,
    CAST(POLYPHARMACY AS DOUBLE) AS POLYPHARMACY, CAST(NUM_PROCEDURES AS DOUBLE) AS NUM_PROCEDURES, CAST(DAY_OF_WEEK AS DOUBLE) AS DAY_OF_WEEK,
    CAST(MONTH AS DOUBLE) AS MONTH, CAST(IS_WEEKEND AS DOUBLE) AS IS_WEEKEND FROM features)
  ON COLUMNS(* EXCLUDE (year)) INTO NAME feature VALUE v
), sizes AS (SELECT year, count(*) AS n FROM features GROUP BY year
), at_values AS (
  SELECT y.feature, y.year, x.v,
         (SELECT count(*) FROM numbers o WHERE o.feature = y.feature AND o.year = y.year AND o.v <= x.v) AS now,
         (SELECT count(*) FROM numbers o WHERE o.feature = y.feature AND o.year IS NULL AND o.v <= x.v) AS before
  FROM (SELECT DISTINCT feature, year FROM numbers WHERE year IS NOT NULL) y
  JOIN (SELECT DISTINCT feature, v FROM numbers) x USING (feature)
), names AS (
  SELECT year, 'GENDER' AS feature, GENDER AS v FROM features
  UNION ALL SELECT year, 'RACE', RACE FROM features UNION ALL SELECT year, 'ETHNICITY', ETHNICITY FROM features
), shares AS (
  SELECT y.feature, y.year, x.v,
         (SELECT count(*) FROM names o WHERE o.feature = y.feature AND o.year = y.year AND o.v IS NOT DISTINCT FROM x.v) AS now,
         (SELECT count(*) FROM names o WHERE o.feature = y.feature AND o.year IS NULL AND o.v IS NOT DISTINCT FROM x.v) AS before
  FROM (SELECT DISTINCT feature, year FROM names WHERE year IS NOT NULL) y
  JOIN (SELECT DISTINCT feature, v FROM names) x USING (feature)
), past AS (SELECT count(*) AS n FROM features WHERE year IS NULL)
SELECT feature, year, s.n AS admissions, max(abs(now / s.n - before / nullif(past.n, 0))) AS distance
FROM at_values JOIN sizes s USING (year), past GROUP BY ALL
UNION ALL
SELECT feature, year, s.n, sum(abs(now / s.n - before / nullif(past.n, 0))) / 2
FROM shares JOIN sizes s USING (year), past GROUP BY ALL
