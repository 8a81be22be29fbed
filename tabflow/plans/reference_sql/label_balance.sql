-- Rows per target value, NULL included.
SELECT survived, CAST(count(*) AS BIGINT) AS rows FROM passengers GROUP BY survived
