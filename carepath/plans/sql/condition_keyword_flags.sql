-- Keywords matched by each distinct diagnosis text.
WITH texts AS (SELECT DESCRIPTION, COUNT(*) AS condition_rows FROM conditions WHERE DESCRIPTION IS NOT NULL GROUP BY DESCRIPTION),
kw AS (SELECT keyword, pos FROM (SELECT unnest(['diabetes', 'heart failure', 'myocardial infarction', 'kidney', 'chronic obstructive', 'hypertension', 'stroke']) AS keyword, unnest(range(7)) AS pos))
SELECT t.DESCRIPTION,
       COALESCE((SELECT list(keyword ORDER BY pos) FROM kw WHERE contains(lower(t.DESCRIPTION), kw.keyword)), []) AS keywords,
       CAST((SELECT COUNT(*) FROM kw WHERE contains(lower(t.DESCRIPTION), kw.keyword)) AS INTEGER) AS keyword_count,
       t.condition_rows
FROM texts t
