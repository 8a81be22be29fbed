-- Unlabelled rows filled with fills learned on all labelled rows.
SELECT passenger_id,
       coalesce(CAST(pclass AS DOUBLE), (SELECT avg(CAST(pclass AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l)) AS pclass,
       coalesce(sex, (SELECT sex FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)) AS sex,
       coalesce(CAST(age AS DOUBLE), (SELECT avg(CAST(age AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l)) AS age,
       coalesce(CAST(sibsp AS DOUBLE), (SELECT avg(CAST(sibsp AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l)) AS sibsp,
       coalesce(CAST(parch AS DOUBLE), (SELECT avg(CAST(parch AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l)) AS parch,
       coalesce(CAST(fare AS DOUBLE), (SELECT avg(CAST(fare AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l)) AS fare,
       coalesce(embarked, (SELECT embarked FROM (SELECT * FROM passengers WHERE survived IN (0, 1)) l WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked
FROM new_passengers
