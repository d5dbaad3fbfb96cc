-- Covariance-weighted score of every shot of the latest labelled week against all shots of its machine.
WITH week AS (
  SELECT row_number() OVER () AS rid, factory, Machine_Name, idx, Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position FROM labelled_shots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM labelled_shots)
),
long AS (SELECT * FROM week UNPIVOT (v FOR f IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position))),
mu AS (SELECT factory, Machine_Name, f, avg(v) AS m, count(*) AS n FROM long GROUP BY ALL),
c AS (
  SELECT l.factory, l.Machine_Name, l.rid, l.f, l.v - mu.m AS c, mu.n
  FROM long l JOIN mu ON l.factory = mu.factory AND l.Machine_Name = mu.Machine_Name AND l.f = mu.f
),
cov AS (
  SELECT a.factory, a.Machine_Name, a.f AS fa, b.f AS fb, sum(a.c * b.c) / (max(a.n) - 1) AS s
  FROM c a JOIN c b ON a.factory = b.factory AND a.Machine_Name = b.Machine_Name AND a.rid = b.rid
  WHERE a.n > 1
  GROUP BY ALL
),
u AS (
  SELECT c.factory, c.Machine_Name, c.rid, cov.fb AS f, sum(c.c * cov.s) AS u
  FROM c JOIN cov ON c.factory = cov.factory AND c.Machine_Name = cov.Machine_Name AND c.f = cov.fa
  GROUP BY ALL
),
dots AS (
  SELECT u.factory, u.Machine_Name, u.rid AS i, c.rid AS j, abs(sum(u.u * c.c)) AS d
  FROM u JOIN c ON u.factory = c.factory AND u.Machine_Name = c.Machine_Name AND u.f = c.f
  GROUP BY ALL
),
scores AS (
  SELECT w.factory, w.Machine_Name, w.rid, w.idx, avg(d.d) AS s
  FROM week w LEFT JOIN dots d ON w.factory = d.factory AND w.Machine_Name = d.Machine_Name AND w.rid = d.i
  GROUP BY ALL
),
dist AS (
  SELECT factory, Machine_Name, avg(s) AS ms, stddev_pop(s) AS sd, min(s) AS lo, max(s) AS hi FROM scores GROUP BY ALL
)
SELECT s.factory, s.Machine_Name, s.idx, s.s,
       abs((s.s - ms) / CASE WHEN sd = 0 THEN 1 ELSE sd END) AS std_score,
       (s.s - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS minmax_score
FROM scores s JOIN dist d ON s.factory = d.factory AND s.Machine_Name = d.Machine_Name
