-- Encounters per raw class value, most frequent first.
SELECT ENCOUNTERCLASS, COUNT(*) AS encounter_count FROM encounters
WHERE ENCOUNTERCLASS IS NOT NULL GROUP BY ENCOUNTERCLASS
ORDER BY encounter_count DESC, ENCOUNTERCLASS ASC
