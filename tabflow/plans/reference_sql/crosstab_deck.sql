-- Survivors and non-survivors per cabin deck letter.
SELECT nullif(regexp_extract(cabin, '([A-Za-z])', 1), '') AS deck,
       CAST(sum(CASE WHEN survived = 0 THEN 1 END) AS BIGINT) AS label_0,
       CAST(sum(CASE WHEN survived = 1 THEN 1 END) AS BIGINT) AS label_1
FROM passengers
GROUP BY 1
