-- Missing ports filled with the most frequent port.
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin,
       coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked
FROM passengers
