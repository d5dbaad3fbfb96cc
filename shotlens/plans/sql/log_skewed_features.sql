-- Skewness of the fence sensors before and after log10(x + |min| + 1) where it exceeds 2.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", CASE WHEN isnan(Average_Back_Pressure) THEN NULL ELSE Average_Back_Pressure END AS Average_Back_Pressure, CASE WHEN isnan(Average_Screw_RPM) THEN NULL ELSE Average_Screw_RPM END AS Average_Screw_RPM, CASE WHEN isnan(Clamp_Close_Time) THEN NULL ELSE Clamp_Close_Time END AS Clamp_Close_Time, CASE WHEN isnan(Clamp_Open_Position) THEN NULL ELSE Clamp_Open_Position END AS Clamp_Open_Position, CASE WHEN isnan(Cushion_Position) THEN NULL ELSE Cushion_Position END AS Cushion_Position, CASE WHEN isnan(Cycle_Time) THEN NULL ELSE Cycle_Time END AS Cycle_Time, CASE WHEN isnan(Filling_Time) THEN NULL ELSE Filling_Time END AS Filling_Time, CASE WHEN isnan(Injection_Time) THEN NULL ELSE Injection_Time END AS Injection_Time, CASE WHEN isnan(Plasticizing_Position) THEN NULL ELSE Plasticizing_Position END AS Plasticizing_Position, CASE WHEN isnan(Plasticizing_Time) THEN NULL ELSE Plasticizing_Time END AS Plasticizing_Time, CASE WHEN isnan(Switch_Over_Position) THEN NULL ELSE Switch_Over_Position END AS Switch_Over_Position
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
vals AS (
  SELECT factory, Machine_Name, feature, x FROM shots UNPIVOT INCLUDE NULLS (x FOR feature IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position))
),
mins AS (SELECT factory, Machine_Name, feature, min(x) AS mn FROM vals GROUP BY ALL),
logged AS (
  SELECT v.factory, v.Machine_Name, v.feature, log10(v.x + abs(mins.mn) + 1) AS x
  FROM vals v JOIN mins ON v.factory = mins.factory AND v.Machine_Name IS NOT DISTINCT FROM mins.Machine_Name
                       AND v.feature = mins.feature
),
before AS (
  SELECT factory, Machine_Name, feature, n,
         CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / power(m2, 1.5) END AS skew
  FROM (
    SELECT v.factory, v.Machine_Name, v.feature, mu.n, avg(power(x - m, 2)) AS m2, avg(power(x - m, 3)) AS m3
    FROM vals v JOIN (SELECT factory, Machine_Name, feature, count(x) AS n, avg(x) AS m FROM vals GROUP BY ALL) mu
      ON v.factory = mu.factory AND v.Machine_Name IS NOT DISTINCT FROM mu.Machine_Name AND v.feature = mu.feature
    GROUP BY v.factory, v.Machine_Name, v.feature, mu.n)),
after AS (
  SELECT factory, Machine_Name, feature, n,
         CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / power(m2, 1.5) END AS skew
  FROM (
    SELECT v.factory, v.Machine_Name, v.feature, mu.n, avg(power(x - m, 2)) AS m2, avg(power(x - m, 3)) AS m3
    FROM logged v JOIN (SELECT factory, Machine_Name, feature, count(x) AS n, avg(x) AS m FROM logged GROUP BY ALL) mu
      ON v.factory = mu.factory AND v.Machine_Name IS NOT DISTINCT FROM mu.Machine_Name AND v.feature = mu.feature
    GROUP BY v.factory, v.Machine_Name, v.feature, mu.n))
SELECT b.factory, b.Machine_Name, b.feature, b.skew AS skew_before, coalesce(b.skew > 2, false) AS transformed,
       CASE WHEN coalesce(b.skew > 2, false) THEN a.skew END AS skew_after
FROM before b LEFT JOIN after a ON b.factory = a.factory AND b.Machine_Name IS NOT DISTINCT FROM a.Machine_Name
                               AND b.feature = a.feature
