-- Admissions joined into continuous episodes of care, with the gap to the patient's next episode.
WITH stays AS (
  SELECT Id, PATIENT, START, GREATEST(START, COALESCE(STOP, START)) AS ends FROM encounters
  WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL AND START IS NOT NULL
), marked AS (
  SELECT *, max(ends) OVER (PARTITION BY PATIENT ORDER BY START, Id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM stays
), numbered AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR START >= latest + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY PATIENT ORDER BY START, Id ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
), episodes AS (
  SELECT PATIENT, episode, arg_min(Id, (START, Id)) AS EPISODE_ID, min(START) AS START, max(ends) AS STOP, count(*) AS admissions
  FROM numbered GROUP BY PATIENT, episode
), gaps AS (
  SELECT *, lead(START) OVER (PARTITION BY PATIENT ORDER BY episode) AS following FROM episodes
), days AS (
  SELECT *, (epoch_us(following) - epoch_us(STOP)) // 86400000000 AS DAYS_TO_NEXT FROM gaps
)
SELECT EPISODE_ID, PATIENT, START, STOP, admissions, DAYS_TO_NEXT,
       COALESCE(DAYS_TO_NEXT BETWEEN 1 AND 30, false) AS READMITTED_30, following IS NULL AS is_last
FROM days
