-- Numeric profile of the unlabelled table.
SELECT 'passenger_id' AS column_name, CAST(count(passenger_id) AS BIGINT) AS count, avg(CAST(passenger_id AS DOUBLE)) AS mean, stddev_samp(CAST(passenger_id AS DOUBLE)) AS std, min(CAST(passenger_id AS DOUBLE)) AS min, quantile_cont(CAST(passenger_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(passenger_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(passenger_id AS DOUBLE), 0.75) AS p75, max(CAST(passenger_id AS DOUBLE)) AS max FROM new_passengers
UNION ALL SELECT 'pclass' AS column_name, CAST(count(pclass) AS BIGINT) AS count, avg(CAST(pclass AS DOUBLE)) AS mean, stddev_samp(CAST(pclass AS DOUBLE)) AS std, min(CAST(pclass AS DOUBLE)) AS min, quantile_cont(CAST(pclass AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(pclass AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(pclass AS DOUBLE), 0.75) AS p75, max(CAST(pclass AS DOUBLE)) AS max FROM new_passengers
UNION ALL SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS count, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std, min(CAST(age AS DOUBLE)) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75, max(CAST(age AS DOUBLE)) AS max FROM new_passengers
UNION ALL SELECT 'sibsp' AS column_name, CAST(count(sibsp) AS BIGINT) AS count, avg(CAST(sibsp AS DOUBLE)) AS mean, stddev_samp(CAST(sibsp AS DOUBLE)) AS std, min(CAST(sibsp AS DOUBLE)) AS min, quantile_cont(CAST(sibsp AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(sibsp AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(sibsp AS DOUBLE), 0.75) AS p75, max(CAST(sibsp AS DOUBLE)) AS max FROM new_passengers
UNION ALL SELECT 'parch' AS column_name, CAST(count(parch) AS BIGINT) AS count, avg(CAST(parch AS DOUBLE)) AS mean, stddev_samp(CAST(parch AS DOUBLE)) AS std, min(CAST(parch AS DOUBLE)) AS min, quantile_cont(CAST(parch AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(parch AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(parch AS DOUBLE), 0.75) AS p75, max(CAST(parch AS DOUBLE)) AS max FROM new_passengers
UNION ALL SELECT 'fare' AS column_name, CAST(count(fare) AS BIGINT) AS count, avg(CAST(fare AS DOUBLE)) AS mean, stddev_samp(CAST(fare AS DOUBLE)) AS std, min(CAST(fare AS DOUBLE)) AS min, quantile_cont(CAST(fare AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(fare AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(fare AS DOUBLE), 0.75) AS p75, max(CAST(fare AS DOUBLE)) AS max FROM new_passengers
