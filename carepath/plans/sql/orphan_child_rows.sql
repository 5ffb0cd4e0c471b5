-- Null and dangling references per child table and column.
SELECT 'encounters' AS table_name, 'PATIENT' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NOT NULL AND PATIENT NOT IN (SELECT Id FROM patients)) AS orphan_rows
FROM encounters
UNION ALL
SELECT 'conditions' AS table_name, 'PATIENT' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NOT NULL AND PATIENT NOT IN (SELECT Id FROM patients)) AS orphan_rows
FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'ENCOUNTER' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM encounters)) AS orphan_rows
FROM conditions
UNION ALL
SELECT 'medications' AS table_name, 'PATIENT' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NOT NULL AND PATIENT NOT IN (SELECT Id FROM patients)) AS orphan_rows
FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'ENCOUNTER' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM encounters)) AS orphan_rows
FROM medications
UNION ALL
SELECT 'procedures' AS table_name, 'PATIENT' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NOT NULL AND PATIENT NOT IN (SELECT Id FROM patients)) AS orphan_rows
FROM procedures
UNION ALL
SELECT 'procedures' AS table_name, 'ENCOUNTER' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM encounters)) AS orphan_rows
FROM procedures
UNION ALL
SELECT 'observations' AS table_name, 'PATIENT' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE PATIENT IS NOT NULL AND PATIENT NOT IN (SELECT Id FROM patients)) AS orphan_rows
FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'ENCOUNTER' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM encounters)) AS orphan_rows
FROM observations
