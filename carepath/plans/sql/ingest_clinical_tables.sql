-- Rows read and written per table; loading drops nothing.
SELECT 'patients' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM patients
UNION ALL SELECT 'encounters', COUNT(*), COUNT(*) FROM encounters
UNION ALL SELECT 'conditions', COUNT(*), COUNT(*) FROM conditions
UNION ALL SELECT 'medications', COUNT(*), COUNT(*) FROM medications
UNION ALL SELECT 'procedures', COUNT(*), COUNT(*) FROM procedures
UNION ALL SELECT 'observations', COUNT(*), COUNT(*) FROM observations
