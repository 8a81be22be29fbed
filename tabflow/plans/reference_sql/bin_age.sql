-- Ten-year band of each age, missing ages filled with the mean.
SELECT passenger_id, age, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS age_bin FROM passengers
