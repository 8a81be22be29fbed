-- Numeric profile of the cleaned view.
SELECT 'passenger_id' AS column_name, CAST(count(passenger_id) AS BIGINT) AS count, avg(CAST(passenger_id AS DOUBLE)) AS mean, stddev_samp(CAST(passenger_id AS DOUBLE)) AS std, min(CAST(passenger_id AS DOUBLE)) AS min, quantile_cont(CAST(passenger_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(passenger_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(passenger_id AS DOUBLE), 0.75) AS p75, max(CAST(passenger_id AS DOUBLE)) AS max FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c
UNION ALL SELECT 'survived' AS column_name, CAST(count(survived) AS BIGINT) AS count, avg(CAST(survived AS DOUBLE)) AS mean, stddev_samp(CAST(survived AS DOUBLE)) AS std, min(CAST(survived AS DOUBLE)) AS min, quantile_cont(CAST(survived AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(survived AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(survived AS DOUBLE), 0.75) AS p75, max(CAST(survived AS DOUBLE)) AS max FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c
UNION ALL SELECT 'pclass' AS column_name, CAST(count(pclass) AS BIGINT) AS count, avg(CAST(pclass AS DOUBLE)) AS mean, stddev_samp(CAST(pclass AS DOUBLE)) AS std, min(CAST(pclass AS DOUBLE)) AS min, quantile_cont(CAST(pclass AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(pclass AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(pclass AS DOUBLE), 0.75) AS p75, max(CAST(pclass AS DOUBLE)) AS max FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c
UNION ALL SELECT 'sibsp' AS column_name, CAST(count(sibsp) AS BIGINT) AS count, avg(CAST(sibsp AS DOUBLE)) AS mean, stddev_samp(CAST(sibsp AS DOUBLE)) AS std, min(CAST(sibsp AS DOUBLE)) AS min, quantile_cont(CAST(sibsp AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(sibsp AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(sibsp AS DOUBLE), 0.75) AS p75, max(CAST(sibsp AS DOUBLE)) AS max FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c
UNION ALL SELECT 'parch' AS column_name, CAST(count(parch) AS BIGINT) AS count, avg(CAST(parch AS DOUBLE)) AS mean, stddev_samp(CAST(parch AS DOUBLE)) AS std, min(CAST(parch AS DOUBLE)) AS min, quantile_cont(CAST(parch AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(parch AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(parch AS DOUBLE), 0.75) AS p75, max(CAST(parch AS DOUBLE)) AS max FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c
UNION ALL SELECT 'fare' AS column_name, CAST(count(fare) AS BIGINT) AS count, avg(CAST(fare AS DOUBLE)) AS mean, stddev_samp(CAST(fare AS DOUBLE)) AS std, min(CAST(fare AS DOUBLE)) AS min, quantile_cont(CAST(fare AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(fare AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(fare AS DOUBLE), 0.75) AS p75, max(CAST(fare AS DOUBLE)) AS max FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c
