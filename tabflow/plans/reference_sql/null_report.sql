-- Columns of the labelled table with missing values.
WITH t AS (SELECT count(*) AS n, count(*) - count(passenger_id) AS passenger_id, count(*) - count(survived) AS survived, count(*) - count(pclass) AS pclass, count(*) - count(name) AS name, count(*) - count(sex) AS sex, count(*) - count(age) AS age, count(*) - count(sibsp) AS sibsp, count(*) - count(parch) AS parch, count(*) - count(ticket) AS ticket, count(*) - count(fare) AS fare, count(*) - count(cabin) AS cabin, count(*) - count(embarked) AS embarked FROM passengers)
SELECT column_name, CAST(null_ct AS BIGINT) AS null_ct,
       CAST(floor((null_ct * 200 + n) / (2 * n)) AS BIGINT) AS pct_null
FROM (
  SELECT 'passenger_id' AS column_name, passenger_id AS null_ct, n FROM t
  UNION ALL SELECT 'survived' AS column_name, survived AS null_ct, n FROM t
  UNION ALL SELECT 'pclass' AS column_name, pclass AS null_ct, n FROM t
  UNION ALL SELECT 'name' AS column_name, name AS null_ct, n FROM t
  UNION ALL SELECT 'sex' AS column_name, sex AS null_ct, n FROM t
  UNION ALL SELECT 'age' AS column_name, age AS null_ct, n FROM t
  UNION ALL SELECT 'sibsp' AS column_name, sibsp AS null_ct, n FROM t
  UNION ALL SELECT 'parch' AS column_name, parch AS null_ct, n FROM t
  UNION ALL SELECT 'ticket' AS column_name, ticket AS null_ct, n FROM t
  UNION ALL SELECT 'fare' AS column_name, fare AS null_ct, n FROM t
  UNION ALL SELECT 'cabin' AS column_name, cabin AS null_ct, n FROM t
  UNION ALL SELECT 'embarked' AS column_name, embarked AS null_ct, n FROM t
) c
WHERE null_ct > 0
