-- Numeric predictors, filled and standardised by what the build rows have.
WITH rows AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60 THEN 'build' ELSE 'test' END AS split
  FROM passengers WHERE survived IN (0, 1)
), means AS (
  SELECT avg(pclass) AS pclass, avg(age) AS age, avg(sibsp) AS sibsp, avg(parch) AS parch, avg(fare) AS fare FROM rows WHERE split = 'build'
), filled AS (
  SELECT passenger_id, split, coalesce(r.pclass, m.pclass) AS pclass, coalesce(r.age, m.age) AS age, coalesce(r.sibsp, m.sibsp) AS sibsp,
         coalesce(r.parch, m.parch) AS parch, coalesce(r.fare, m.fare) AS fare
  FROM rows r, means m
), spread AS (
  SELECT stddev_samp(pclass) AS pclass, stddev_samp(age) AS age, stddev_samp(sibsp) AS sibsp, stddev_samp(parch) AS parch, stddev_samp(fare) AS fare
  FROM filled WHERE split = 'build'
)
SELECT passenger_id, split, (f.pclass - m.pclass) / s.pclass AS pclass, (f.age - m.age) / s.age AS age, (f.sibsp - m.sibsp) / s.sibsp AS sibsp,
       (f.parch - m.parch) / s.parch AS parch, (f.fare - m.fare) / s.fare AS fare
FROM filled f, means m, spread s
