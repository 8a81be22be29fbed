-- Fill of every predictor learned on labelled build rows.
SELECT 'pclass' AS column_name, 'mean' AS method, (SELECT avg(CAST(pclass AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text
UNION ALL SELECT 'sex', 'mode', CAST(NULL AS DOUBLE), (SELECT sex FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)
UNION ALL SELECT 'age' AS column_name, 'mean' AS method, (SELECT avg(CAST(age AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text
UNION ALL SELECT 'sibsp' AS column_name, 'mean' AS method, (SELECT avg(CAST(sibsp AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text
UNION ALL SELECT 'parch' AS column_name, 'mean' AS method, (SELECT avg(CAST(parch AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text
UNION ALL SELECT 'fare' AS column_name, 'mean' AS method, (SELECT avg(CAST(fare AS DOUBLE)) FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text
UNION ALL SELECT 'embarked', 'mode', CAST(NULL AS DOUBLE), (SELECT embarked FROM (SELECT * FROM passengers WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60) b WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)
