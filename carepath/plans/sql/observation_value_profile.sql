-- Numeric share, missing-value tokens and padding of observation values per code.
SELECT CODE, COUNT(*) AS rows, COUNT(*) FILTER (WHERE VALUE IS NULL) AS null_rows,
       COUNT(TRY_CAST(trim(VALUE) AS DOUBLE)) AS numeric_rows,
       COUNT(*) FILTER (WHERE trim(VALUE) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None')) AS token_rows,
       COUNT(*) FILTER (WHERE VALUE <> trim(VALUE)) AS padded_rows,
       MIN(TRY_CAST(trim(VALUE) AS DOUBLE)) AS min_value, MAX(TRY_CAST(trim(VALUE) AS DOUBLE)) AS max_value
FROM observations GROUP BY CODE
