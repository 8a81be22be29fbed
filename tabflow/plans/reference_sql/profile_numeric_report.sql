-- Numeric profile rounded half away from zero to three places.
SELECT 'passenger_id' AS column_name, CAST(count(passenger_id) AS BIGINT) AS count, sign(avg(CAST(passenger_id AS DOUBLE))) * floor(abs(avg(CAST(passenger_id AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(passenger_id AS DOUBLE))) * floor(abs(stddev_samp(CAST(passenger_id AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(passenger_id AS DOUBLE))) * floor(abs(min(CAST(passenger_id AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(passenger_id AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(passenger_id AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(passenger_id AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(passenger_id AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(passenger_id AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(passenger_id AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(passenger_id AS DOUBLE))) * floor(abs(max(CAST(passenger_id AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
UNION ALL SELECT 'survived' AS column_name, CAST(count(survived) AS BIGINT) AS count, sign(avg(CAST(survived AS DOUBLE))) * floor(abs(avg(CAST(survived AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(survived AS DOUBLE))) * floor(abs(stddev_samp(CAST(survived AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(survived AS DOUBLE))) * floor(abs(min(CAST(survived AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(survived AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(survived AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(survived AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(survived AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(survived AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(survived AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(survived AS DOUBLE))) * floor(abs(max(CAST(survived AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
UNION ALL SELECT 'pclass' AS column_name, CAST(count(pclass) AS BIGINT) AS count, sign(avg(CAST(pclass AS DOUBLE))) * floor(abs(avg(CAST(pclass AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(pclass AS DOUBLE))) * floor(abs(stddev_samp(CAST(pclass AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(pclass AS DOUBLE))) * floor(abs(min(CAST(pclass AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(pclass AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(pclass AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(pclass AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(pclass AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(pclass AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(pclass AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(pclass AS DOUBLE))) * floor(abs(max(CAST(pclass AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
UNION ALL SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS count, sign(avg(CAST(age AS DOUBLE))) * floor(abs(avg(CAST(age AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(age AS DOUBLE))) * floor(abs(stddev_samp(CAST(age AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(age AS DOUBLE))) * floor(abs(min(CAST(age AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(age AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(age AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(age AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(age AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(age AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(age AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(age AS DOUBLE))) * floor(abs(max(CAST(age AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
UNION ALL SELECT 'sibsp' AS column_name, CAST(count(sibsp) AS BIGINT) AS count, sign(avg(CAST(sibsp AS DOUBLE))) * floor(abs(avg(CAST(sibsp AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(sibsp AS DOUBLE))) * floor(abs(stddev_samp(CAST(sibsp AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(sibsp AS DOUBLE))) * floor(abs(min(CAST(sibsp AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(sibsp AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(sibsp AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(sibsp AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(sibsp AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(sibsp AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(sibsp AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(sibsp AS DOUBLE))) * floor(abs(max(CAST(sibsp AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
UNION ALL SELECT 'parch' AS column_name, CAST(count(parch) AS BIGINT) AS count, sign(avg(CAST(parch AS DOUBLE))) * floor(abs(avg(CAST(parch AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(parch AS DOUBLE))) * floor(abs(stddev_samp(CAST(parch AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(parch AS DOUBLE))) * floor(abs(min(CAST(parch AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(parch AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(parch AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(parch AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(parch AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(parch AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(parch AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(parch AS DOUBLE))) * floor(abs(max(CAST(parch AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
UNION ALL SELECT 'fare' AS column_name, CAST(count(fare) AS BIGINT) AS count, sign(avg(CAST(fare AS DOUBLE))) * floor(abs(avg(CAST(fare AS DOUBLE))) * 1000 + 0.5) / 1000 AS mean, sign(stddev_samp(CAST(fare AS DOUBLE))) * floor(abs(stddev_samp(CAST(fare AS DOUBLE))) * 1000 + 0.5) / 1000 AS std, sign(min(CAST(fare AS DOUBLE))) * floor(abs(min(CAST(fare AS DOUBLE))) * 1000 + 0.5) / 1000 AS min, sign(quantile_cont(CAST(fare AS DOUBLE), 0.25)) * floor(abs(quantile_cont(CAST(fare AS DOUBLE), 0.25)) * 1000 + 0.5) / 1000 AS p25, sign(quantile_cont(CAST(fare AS DOUBLE), 0.5)) * floor(abs(quantile_cont(CAST(fare AS DOUBLE), 0.5)) * 1000 + 0.5) / 1000 AS p50, sign(quantile_cont(CAST(fare AS DOUBLE), 0.75)) * floor(abs(quantile_cont(CAST(fare AS DOUBLE), 0.75)) * 1000 + 0.5) / 1000 AS p75, sign(max(CAST(fare AS DOUBLE))) * floor(abs(max(CAST(fare AS DOUBLE))) * 1000 + 0.5) / 1000 AS max FROM passengers
