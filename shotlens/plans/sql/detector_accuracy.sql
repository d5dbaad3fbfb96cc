-- Confusion counts and accuracy measures of each logged detector against the weekly labels.
WITH labels AS (
  SELECT factory, CASE WHEN Machine_Name = '' THEN '25' ELSE Machine_Name END AS m, "TimeStamp", max(Class) AS Class
  FROM labelled_shots GROUP BY ALL
),
joined AS (
  SELECT l.*, b.Class FROM result_log l
  JOIN labels b ON l.factory = b.factory AND l.Machine_Name = b.m AND l."TimeStamp" = b."TimeStamp"
),
flags AS (
  SELECT *, CASE WHEN model_name = 'ocsvm' THEN Anomaly = -1 ELSE Anomaly = 1 END AS pred FROM joined
),
c AS (
  SELECT factory, Machine_Name, model_name,
         count(*) FILTER (WHERE Class <> 1 AND NOT pred) AS tn, count(*) FILTER (WHERE Class <> 1 AND pred) AS fp,
         count(*) FILTER (WHERE Class = 1 AND NOT pred) AS fn, count(*) FILTER (WHERE Class = 1 AND pred) AS tp
  FROM flags GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS sp
  FROM (SELECT factory, Machine_Name, model_name, tn::DOUBLE tn, fp::DOUBLE fp, fn::DOUBLE fn, tp::DOUBLE tp FROM c)
)
SELECT factory, Machine_Name, model_name, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
       p AS precision, r AS recall, sqrt(sp * r) AS gmean, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END AS fscore,
       (r + sp) / 2 AS auc
FROM m
