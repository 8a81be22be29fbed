-- Bucket and split of each distinct id.
SELECT passenger_id, CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN bucket <= 60 THEN 'build' ELSE 'test' END AS split
FROM (SELECT DISTINCT passenger_id, CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS bucket FROM passengers) s
