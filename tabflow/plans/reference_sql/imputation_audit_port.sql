-- Ids with a missing port, before and after mode filling.
SELECT DISTINCT passenger_id, CAST(NULL AS VARCHAR) AS embarked_before, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS embarked_after
FROM passengers WHERE embarked IS NULL
