-- Case id, target and the seven predictors.
SELECT passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked FROM passengers
