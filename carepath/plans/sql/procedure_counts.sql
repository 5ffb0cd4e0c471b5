-- Procedure rows per encounter.
SELECT ENCOUNTER, COUNT(*) AS NUM_PROCEDURES FROM procedures WHERE ENCOUNTER IS NOT NULL GROUP BY ENCOUNTER
