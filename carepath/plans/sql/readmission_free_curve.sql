-- Share of episodes of care without a readmission after each number of days; last episodes are lost from view.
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
), ended AS (
  SELECT d.following IS NOT NULL AS back,
         CASE WHEN d.following IS NOT NULL THEN d.DAYS_TO_NEXT
              ELSE GREATEST(0, CAST(floor((epoch_us(LEAST(TIMESTAMP '2026-01-01', COALESCE(CAST(p.DEATHDATE AS TIMESTAMP), TIMESTAMP '2026-01-01')))
                                           - epoch_us(d.STOP)) / 86400000000) AS BIGINT)) END AS days
  FROM days d LEFT JOIN patients p ON p.Id = d.PATIENT
), counted AS (
  SELECT days, count(*) FILTER (WHERE back) AS readmitted, count(*) FILTER (WHERE NOT back) AS lost FROM ended GROUP BY days
), risk AS (
  SELECT c.*, (SELECT count(*) FROM ended e WHERE e.days >= c.days) AS at_risk FROM counted c
)
SELECT days, at_risk, readmitted, lost, product(1 - readmitted / at_risk) OVER (ORDER BY days) AS readmission_free FROM risk
