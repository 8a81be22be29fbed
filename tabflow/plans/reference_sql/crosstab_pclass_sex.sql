-- Per 'class,sex' text key; a NULL part is empty.
SELECT coalesce(CAST(pclass AS VARCHAR), '') || ',' || coalesce(sex, '') AS cls_sex,
       CAST(sum(CASE WHEN survived = 0 THEN 1 END) AS BIGINT) AS label_0,
       CAST(sum(CASE WHEN survived = 1 THEN 1 END) AS BIGINT) AS label_1
FROM passengers
GROUP BY 1
