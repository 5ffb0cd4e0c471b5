-- Lifetime prescription rows per patient and the polypharmacy flag.
SELECT PATIENT, COUNT(*) AS TOTAL_MEDICATIONS, CAST(COUNT(*) >= 5 AS INTEGER) AS POLYPHARMACY
FROM medications WHERE PATIENT IS NOT NULL GROUP BY PATIENT
