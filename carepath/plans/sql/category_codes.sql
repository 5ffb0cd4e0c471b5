-- Codes of the categorical features in sorted value order.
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
base AS (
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
    (SELECT COUNT(*) FROM conditions d WHERE d.PATIENT = b.PATIENT) AS tc,
    (SELECT COUNT(*) FROM medications m WHERE m.PATIENT = b.PATIENT) AS tm,
    (SELECT COUNT(*) FROM procedures x WHERE x.ENCOUNTER = b.Id) AS np
  FROM base b
), ft AS (
  SELECT Id, PATIENT,
    COALESCE(age_years, 0.0) AS AGE_AT_ADMISSION,
    COALESCE(stay_days, 0) AS LENGTH_OF_STAY,
    p30 AS PRIOR_ADMITS_30, p90 AS PRIOR_ADMITS_90, p180 AS PRIOR_ADMITS_180, p365 AS PRIOR_ADMITS_365,
    CAST(hr AS INTEGER) AS HIGH_RISK_CONDITIONS, tc AS TOTAL_CONDITIONS, tm AS TOTAL_MEDICATIONS,
    CAST(tm >= 5 AS INTEGER) AS POLYPHARMACY, np AS NUM_PROCEDURES,
    CAST(COALESCE(dow, 0) AS INTEGER) AS DAY_OF_WEEK, CAST(COALESCE(month(START), 0) AS INTEGER) AS MONTH,
    CASE WHEN dow IN (5, 6) THEN 1 ELSE 0 END AS IS_WEEKEND,
    GENDER, RACE, ETHNICITY, CAST(READMITTED_30 AS INTEGER) AS READMITTED_30
  FROM feat
), codes AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'GENDER' AS column_name, COALESCE(GENDER, 'unknown') AS value FROM ft
        UNION SELECT DISTINCT 'RACE', COALESCE(RACE, 'unknown') FROM ft
        UNION SELECT DISTINCT 'ETHNICITY', COALESCE(ETHNICITY, 'unknown') FROM ft)
)
SELECT * FROM codes
