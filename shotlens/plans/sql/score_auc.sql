-- Mann-Whitney ROC area of each logged loss against the weekly labels, ties counting one half.
WITH labels AS (
  SELECT factory, CASE WHEN Machine_Name = '' THEN '25' ELSE Machine_Name END AS m, "TimeStamp", max(Class) AS Class
  FROM labelled_shots GROUP BY ALL
),
joined AS (
  SELECT l.*, b.Class FROM result_log l
  JOIN labels b ON l.factory = b.factory AND l.Machine_Name = b.m AND l."TimeStamp" = b."TimeStamp"
),
rows AS (SELECT * FROM joined WHERE Loss_mae IS NOT NULL),
pn AS (
  SELECT factory, Machine_Name, model_name, count(*) FILTER (WHERE Class = 1) AS positives,
         count(*) FILTER (WHERE Class = 0) AS negatives
  FROM rows GROUP BY ALL
),
pairs AS (
  SELECT p.factory, p.Machine_Name, p.model_name,
         sum(CASE WHEN p.Loss_mae > n.Loss_mae THEN 1.0 WHEN p.Loss_mae = n.Loss_mae THEN 0.5 ELSE 0 END) AS area
  FROM rows p JOIN rows n ON p.factory = n.factory AND p.Machine_Name = n.Machine_Name AND p.model_name = n.model_name
  WHERE p.Class = 1 AND n.Class = 0
  GROUP BY ALL
)
SELECT pn.factory, pn.Machine_Name, pn.model_name, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN area / (positives::DOUBLE * negatives) END AS auc
FROM pn LEFT JOIN pairs ON pn.factory = pairs.factory AND pn.Machine_Name = pairs.Machine_Name
                       AND pn.model_name = pairs.model_name
