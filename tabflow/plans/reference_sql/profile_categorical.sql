-- Text profile of the labelled table.
SELECT 'name' AS column_name, (SELECT CAST(count(name) AS BIGINT) FROM passengers) AS count, (SELECT CAST(count(DISTINCT name) AS BIGINT) FROM passengers) AS "unique", (SELECT v FROM (SELECT name AS v, count(*) AS n FROM passengers WHERE name IS NOT NULL GROUP BY name ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT name AS v, count(*) AS n FROM passengers WHERE name IS NOT NULL GROUP BY name ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
UNION ALL SELECT 'sex' AS column_name, (SELECT CAST(count(sex) AS BIGINT) FROM passengers) AS count, (SELECT CAST(count(DISTINCT sex) AS BIGINT) FROM passengers) AS "unique", (SELECT v FROM (SELECT sex AS v, count(*) AS n FROM passengers WHERE sex IS NOT NULL GROUP BY sex ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT sex AS v, count(*) AS n FROM passengers WHERE sex IS NOT NULL GROUP BY sex ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
UNION ALL SELECT 'ticket' AS column_name, (SELECT CAST(count(ticket) AS BIGINT) FROM passengers) AS count, (SELECT CAST(count(DISTINCT ticket) AS BIGINT) FROM passengers) AS "unique", (SELECT v FROM (SELECT ticket AS v, count(*) AS n FROM passengers WHERE ticket IS NOT NULL GROUP BY ticket ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT ticket AS v, count(*) AS n FROM passengers WHERE ticket IS NOT NULL GROUP BY ticket ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
UNION ALL SELECT 'cabin' AS column_name, (SELECT CAST(count(cabin) AS BIGINT) FROM passengers) AS count, (SELECT CAST(count(DISTINCT cabin) AS BIGINT) FROM passengers) AS "unique", (SELECT v FROM (SELECT cabin AS v, count(*) AS n FROM passengers WHERE cabin IS NOT NULL GROUP BY cabin ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT cabin AS v, count(*) AS n FROM passengers WHERE cabin IS NOT NULL GROUP BY cabin ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
UNION ALL SELECT 'embarked' AS column_name, (SELECT CAST(count(embarked) AS BIGINT) FROM passengers) AS count, (SELECT CAST(count(DISTINCT embarked) AS BIGINT) FROM passengers) AS "unique", (SELECT v FROM (SELECT embarked AS v, count(*) AS n FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY n DESC, v LIMIT 1) t) AS top, coalesce((SELECT CAST(n AS BIGINT) FROM (SELECT embarked AS v, count(*) AS n FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY n DESC, v LIMIT 1) t), 0) AS freq
