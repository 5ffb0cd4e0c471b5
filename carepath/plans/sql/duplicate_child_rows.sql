-- Total, distinct and repeated rows of the keyless tables.
SELECT 'conditions' AS table_name, CAST(SUM(copies) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT COUNT(*) AS copies FROM conditions GROUP BY START, STOP, PATIENT, ENCOUNTER, CODE, DESCRIPTION)
UNION ALL
SELECT 'medications' AS table_name, CAST(SUM(copies) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT COUNT(*) AS copies FROM medications GROUP BY START, STOP, PATIENT, ENCOUNTER, CODE, DESCRIPTION, DISPENSES, TOTALCOST)
UNION ALL
SELECT 'procedures' AS table_name, CAST(SUM(copies) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT COUNT(*) AS copies FROM procedures GROUP BY START, STOP, PATIENT, ENCOUNTER, CODE, DESCRIPTION, BASE_COST)
UNION ALL
SELECT 'observations' AS table_name, CAST(SUM(copies) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT COUNT(*) AS copies FROM observations GROUP BY DATE, PATIENT, ENCOUNTER, CATEGORY, CODE, DESCRIPTION, VALUE, UNITS, TYPE)
