-- Per port, missing ports filled with the most frequent port.
SELECT coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked,
       CAST(sum(CASE WHEN survived = 0 THEN 1 END) AS BIGINT) AS label_0,
       CAST(sum(CASE WHEN survived = 1 THEN 1 END) AS BIGINT) AS label_1
FROM passengers
GROUP BY 1
