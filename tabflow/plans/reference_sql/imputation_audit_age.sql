-- Ids with a missing age, before and after mean filling.
SELECT DISTINCT passenger_id, CAST(NULL AS DOUBLE) AS age_before, (SELECT avg(age) FROM passengers) AS age_after
FROM passengers WHERE age IS NULL
