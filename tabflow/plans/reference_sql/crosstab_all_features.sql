-- Every feature's crosstab in one long result.
SELECT feature, value,
       CAST(sum(CASE WHEN survived = 0 THEN 1 END) AS BIGINT) AS label_0,
       CAST(sum(CASE WHEN survived = 1 THEN 1 END) AS BIGINT) AS label_1
FROM (
SELECT 'pclass' AS feature, CAST(pclass AS VARCHAR) AS value, survived FROM passengers
  UNION ALL SELECT 'sex' AS feature, sex AS value, survived FROM passengers
  UNION ALL SELECT 'sibsp' AS feature, CAST(sibsp AS VARCHAR) AS value, survived FROM passengers
  UNION ALL SELECT 'parch' AS feature, CAST(parch AS VARCHAR) AS value, survived FROM passengers
  UNION ALL SELECT 'embarked' AS feature, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS value, survived FROM passengers
  UNION ALL SELECT 'age_bin' AS feature, CASE WHEN coalesce(age, (SELECT avg(age) FROM passengers)) IS NULL THEN NULL WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 10 THEN '0-9' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 20 THEN '10-19' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 30 THEN '20-29' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 40 THEN '30-39' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 50 THEN '40-49' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 60 THEN '50-59' WHEN coalesce(age, (SELECT avg(age) FROM passengers)) < 70 THEN '60-69' ELSE '70plus' END AS value, survived FROM passengers
  UNION ALL SELECT 'cls_sex' AS feature, coalesce(CAST(pclass AS VARCHAR), '') || ',' || coalesce(sex, '') AS value, survived FROM passengers
) f
GROUP BY feature, value
