-- Missing shares of every predictor in both sets, and the distance of its distributions.
WITH rows AS (
  SELECT pclass, sex, age, sibsp, parch, fare, embarked, true AS old FROM passengers WHERE survived IN (0, 1)
  UNION ALL SELECT pclass, sex, age, sibsp, parch, fare, embarked, false FROM new_passengers
), cells AS (
  SELECT 'pclass' AS column_name, CAST(pclass AS DOUBLE) AS number, NULL AS word, old FROM rows
  UNION ALL SELECT 'age', age, NULL, old FROM rows
  UNION ALL SELECT 'sibsp', sibsp, NULL, old FROM rows
  UNION ALL SELECT 'parch', parch, NULL, old FROM rows
  UNION ALL SELECT 'fare', fare, NULL, old FROM rows
  UNION ALL SELECT 'sex', NULL, sex, old FROM rows
  UNION ALL SELECT 'embarked', NULL, embarked, old FROM rows
), sizes AS (
  SELECT column_name, count(*) FILTER (old) AS all_old, count(*) FILTER (NOT old) AS all_new,
         count(coalesce(CAST(number AS VARCHAR), word)) FILTER (old) AS n_old, count(coalesce(CAST(number AS VARCHAR), word)) FILTER (NOT old) AS n_new
  FROM cells GROUP BY column_name
), counts AS (
  SELECT column_name, number, word, count(*) FILTER (old) AS old, count(*) FILTER (NOT old) AS new
  FROM cells WHERE number IS NOT NULL OR word IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT column_name, number, abs(old / n_old - new / n_new) AS apart,
         abs(sum(old) OVER upto / n_old - sum(new) OVER upto / n_new) AS upto
  FROM counts JOIN sizes USING (column_name) WINDOW upto AS (PARTITION BY column_name ORDER BY number)
)
SELECT column_name, 1 - n_old / all_old AS missing_labelled, 1 - n_new / all_new AS missing_new,
       (SELECT CASE WHEN count(number) > 0 THEN max(upto) ELSE sum(apart) / 2 END FROM gaps WHERE gaps.column_name = sizes.column_name) AS distance
FROM sizes
