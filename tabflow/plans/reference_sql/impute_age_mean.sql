-- Missing ages filled with the mean age.
SELECT passenger_id, survived, pclass, name, sex, coalesce(age, (SELECT avg(age) FROM passengers)) AS age,
       sibsp, parch, ticket, fare, cabin, embarked
FROM passengers
