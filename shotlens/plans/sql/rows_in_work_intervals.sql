-- Shots inside their machine's working intervals, with the interval start.
WITH pos AS (
  SELECT factory, Machine_Name, idx, "TimeStamp",
         row_number() OVER (PARTITION BY factory, Machine_Name ORDER BY "TimeStamp", idx) - 1 AS p,
         CASE WHEN isnan(Cycle_Time) THEN NULL ELSE Cycle_Time END AS x
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
),
thr AS (SELECT factory, Machine_Name, quantile_cont(abs(x), 0.5) AS t, count(*) AS n FROM pos GROUP BY ALL),
flag AS (
  SELECT pos.*, coalesce(abs(x) <= t, false) AS idle
  FROM pos JOIN thr ON pos.factory = thr.factory AND pos.Machine_Name IS NOT DISTINCT FROM thr.Machine_Name
),
isl AS (
  SELECT *, p - row_number() OVER (PARTITION BY factory, Machine_Name ORDER BY p) AS g FROM flag WHERE idle
),
spans AS (
  SELECT factory, Machine_Name, min(p) AS s, max(p) AS e FROM isl GROUP BY factory, Machine_Name, g
  HAVING count(*) >= 30
),
bounds AS (
  SELECT factory, Machine_Name, coalesce(lag(e) OVER w + 1, 0) AS start, s AS "end" FROM spans
  WINDOW w AS (PARTITION BY factory, Machine_Name ORDER BY s)
  UNION ALL
  SELECT factory, Machine_Name, max(e) + 1, NULL FROM spans GROUP BY ALL
  UNION ALL
  SELECT factory, Machine_Name, 0, NULL FROM thr t
  WHERE NOT EXISTS (SELECT 1 FROM spans s WHERE s.factory = t.factory AND s.Machine_Name IS NOT DISTINCT FROM t.Machine_Name)
),
intervals AS (
  SELECT b.factory, b.Machine_Name, b.start, coalesce(b."end", t.n) AS "end"
  FROM bounds b JOIN thr t ON b.factory = t.factory AND b.Machine_Name IS NOT DISTINCT FROM t.Machine_Name
  WHERE coalesce(b."end", t.n) - b.start > 50
)
SELECT p.factory, p.Machine_Name, p.idx, p."TimeStamp", CAST(p.p AS BIGINT) AS position,
       CAST(i.start AS BIGINT) AS interval_start
FROM pos p JOIN intervals i ON p.factory = i.factory AND p.Machine_Name IS NOT DISTINCT FROM i.Machine_Name
                           AND p.p >= i.start AND p.p < i."end"
