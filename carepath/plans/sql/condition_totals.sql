-- Lifetime condition rows per patient.
SELECT PATIENT, COUNT(*) AS TOTAL_CONDITIONS FROM conditions WHERE PATIENT IS NOT NULL GROUP BY PATIENT
