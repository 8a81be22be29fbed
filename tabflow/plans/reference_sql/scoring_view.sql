-- Case id and the seven predictors of the unlabelled set.
SELECT passenger_id, pclass, sex, age, sibsp, parch, fare, embarked FROM new_passengers
