-- Survivors and non-survivors per parch as stored.
SELECT parch,
       CAST(sum(CASE WHEN survived = 0 THEN 1 END) AS BIGINT) AS label_0,
       CAST(sum(CASE WHEN survived = 1 THEN 1 END) AS BIGINT) AS label_1
FROM passengers
GROUP BY parch
