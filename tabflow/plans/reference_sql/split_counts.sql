-- Rows and labelled rows of the view and of each split.
WITH s AS (SELECT survived, CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60 THEN 'build' ELSE 'test' END AS split FROM passengers)
SELECT 'all' AS split, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE survived IN (0, 1)) AS BIGINT) AS labelled FROM s
UNION ALL
SELECT split, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE survived IN (0, 1)) AS BIGINT) FROM s GROUP BY split
