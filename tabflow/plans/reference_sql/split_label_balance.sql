-- Rows per split and target value.
SELECT CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60 THEN 'build' ELSE 'test' END AS split, survived,
       CAST(count(*) AS BIGINT) AS rows
FROM passengers GROUP BY 1, 2
