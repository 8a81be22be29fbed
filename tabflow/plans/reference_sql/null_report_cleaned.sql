-- Columns of the cleaned view with missing values.
WITH t AS (SELECT count(*) AS n, count(*) - count(passenger_id) AS passenger_id, count(*) - count(survived) AS survived, count(*) - count(pclass) AS pclass, count(*) - count(sex) AS sex, count(*) - count(age_bin) AS age_bin, count(*) - count(sibsp) AS sibsp, count(*) - count(parch) AS parch, count(*) - count(fare) AS fare, count(*) - count(embarked) AS embarked FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c)
SELECT column_name, CAST(null_ct AS BIGINT) AS null_ct,
       CAST(floor((null_ct * 200 + n) / (2 * n)) AS BIGINT) AS pct_null
FROM (
  SELECT 'passenger_id' AS column_name, passenger_id AS null_ct, n FROM t
  UNION ALL SELECT 'survived' AS column_name, survived AS null_ct, n FROM t
  UNION ALL SELECT 'pclass' AS column_name, pclass AS null_ct, n FROM t
  UNION ALL SELECT 'sex' AS column_name, sex AS null_ct, n FROM t
  UNION ALL SELECT 'age_bin' AS column_name, age_bin AS null_ct, n FROM t
  UNION ALL SELECT 'sibsp' AS column_name, sibsp AS null_ct, n FROM t
  UNION ALL SELECT 'parch' AS column_name, parch AS null_ct, n FROM t
  UNION ALL SELECT 'fare' AS column_name, fare AS null_ct, n FROM t
  UNION ALL SELECT 'embarked' AS column_name, embarked AS null_ct, n FROM t
) c
WHERE null_ct > 0
