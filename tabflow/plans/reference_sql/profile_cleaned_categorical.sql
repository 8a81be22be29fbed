-- Text profile of the cleaned view.
SELECT 'sex' AS column_name, (SELECT CAST(count(sex) AS BIGINT) FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c) AS count, (SELECT CAST(count(DISTINCT sex) AS BIGINT) FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c) AS "unique", (SELECT v FROM (SELECT sex AS v, count(*) AS n FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c WHERE sex IS NOT NULL GROUP BY sex ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT sex AS v, count(*) AS n FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c WHERE sex IS NOT NULL GROUP BY sex ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
UNION ALL SELECT 'age_bin' AS column_name, (SELECT CAST(count(age_bin) AS BIGINT) FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c) AS count, (SELECT CAST(count(DISTINCT age_bin) AS BIGINT) FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c) AS "unique", (SELECT v FROM (SELECT age_bin AS v, count(*) AS n FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c WHERE age_bin IS NOT NULL GROUP BY age_bin ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT age_bin AS v, count(*) AS n FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c WHERE age_bin IS NOT NULL GROUP BY age_bin ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
UNION ALL SELECT 'embarked' AS column_name, (SELECT CAST(count(embarked) AS BIGINT) FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c) AS count, (SELECT CAST(count(DISTINCT embarked) AS BIGINT) FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c) AS "unique", (SELECT v FROM (SELECT embarked AS v, count(*) AS n FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT embarked AS v, count(*) AS n FROM (SELECT passenger_id, survived, pclass, sex, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin,
        sibsp, parch, fare, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers) c WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
