-- Every (encounter, defect) pair.
SELECT Id, 'start_missing' AS issue FROM encounters WHERE START IS NULL
UNION ALL SELECT Id, 'stop_missing' FROM encounters WHERE STOP IS NULL
UNION ALL SELECT Id, 'stop_before_start' FROM encounters WHERE START IS NOT NULL AND STOP IS NOT NULL AND STOP < START
UNION ALL SELECT Id, 'unknown_patient' FROM encounters e WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.Id = e.PATIENT)
UNION ALL SELECT Id, 'class_missing' FROM encounters WHERE ENCOUNTERCLASS IS NULL
UNION ALL SELECT Id, 'class_nonstandard' FROM encounters WHERE ENCOUNTERCLASS IS NOT NULL
  AND ENCOUNTERCLASS NOT IN ('wellness', 'ambulatory', 'outpatient', 'urgentcare', 'emergency', 'inpatient')
