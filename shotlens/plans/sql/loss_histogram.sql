-- Equal-width twenty-bin histogram of logged losses per machine and model, empty bins kept.
WITH vals AS (
  SELECT factory, Machine_Name, model_name, Loss_mae AS x FROM result_log
  WHERE Loss_mae IS NOT NULL AND NOT isnan(Loss_mae)
),
rng AS (SELECT factory, Machine_Name, model_name, min(x) AS lo, max(x) AS hi FROM vals GROUP BY ALL),
binned AS (
  SELECT v.factory, v.Machine_Name, v.model_name,
         CASE WHEN hi = lo THEN 0 ELSE least(19, CAST(floor((x - lo) / ((hi - lo) / 20.0)) AS INTEGER)) END AS bin
  FROM vals v JOIN rng r ON v.factory = r.factory AND v.Machine_Name IS NOT DISTINCT FROM r.Machine_Name
                        AND v.model_name IS NOT DISTINCT FROM r.model_name
),
counts AS (SELECT factory, Machine_Name, model_name, bin, count(*) AS n FROM binned GROUP BY ALL),
spine AS (SELECT r.*, b.bin FROM rng r CROSS JOIN (SELECT range AS bin FROM range(20)) b)
SELECT s.factory, s.Machine_Name, s.model_name, CAST(s.bin AS INTEGER) AS bin,
       lo + s.bin * ((hi - lo) / 20.0) AS lower, lo + (s.bin + 1) * ((hi - lo) / 20.0) AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM spine s LEFT JOIN counts c ON s.factory = c.factory AND s.Machine_Name IS NOT DISTINCT FROM c.Machine_Name
                              AND s.model_name IS NOT DISTINCT FROM c.model_name AND s.bin = c.bin
