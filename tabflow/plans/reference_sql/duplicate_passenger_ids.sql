-- Ids on several rows: rows and distinct versions.
SELECT passenger_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked, count(*) AS n FROM passengers GROUP BY passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked) v
GROUP BY passenger_id
HAVING sum(n) >= 2
