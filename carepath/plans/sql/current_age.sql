-- Age in fractional years at 2026-01-01.
WITH g AS (SELECT Id, epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(CAST(BIRTHDATE AS TIMESTAMP)) AS us FROM patients)
SELECT Id, CAST((us - (((us % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS DOUBLE) / 365.25 AS AGE FROM g
