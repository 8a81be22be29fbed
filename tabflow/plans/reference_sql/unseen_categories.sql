-- Text predictor values of new passengers never seen on labelled rows.
WITH seen AS (
  SELECT 'sex' AS column_name, sex AS value FROM passengers WHERE survived IN (0, 1) AND sex IS NOT NULL
  UNION SELECT 'embarked', embarked FROM passengers WHERE survived IN (0, 1) AND embarked IS NOT NULL
), fresh AS (
  SELECT 'sex' AS column_name, sex AS value FROM new_passengers WHERE sex IS NOT NULL
  UNION ALL SELECT 'embarked', embarked FROM new_passengers WHERE embarked IS NOT NULL
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.column_name = f.column_name AND s.value = f.value)
GROUP BY column_name, value
