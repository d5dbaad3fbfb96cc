-- Sequential quantile fence over the eleven fence sensors per factory and machine name.
WITH s0 AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", CASE WHEN isnan(Average_Back_Pressure) THEN NULL ELSE Average_Back_Pressure END AS Average_Back_Pressure, CASE WHEN isnan(Average_Screw_RPM) THEN NULL ELSE Average_Screw_RPM END AS Average_Screw_RPM, CASE WHEN isnan(Clamp_Close_Time) THEN NULL ELSE Clamp_Close_Time END AS Clamp_Close_Time, CASE WHEN isnan(Clamp_Open_Position) THEN NULL ELSE Clamp_Open_Position END AS Clamp_Open_Position, CASE WHEN isnan(Cushion_Position) THEN NULL ELSE Cushion_Position END AS Cushion_Position, CASE WHEN isnan(Cycle_Time) THEN NULL ELSE Cycle_Time END AS Cycle_Time, CASE WHEN isnan(Filling_Time) THEN NULL ELSE Filling_Time END AS Filling_Time, CASE WHEN isnan(Injection_Time) THEN NULL ELSE Injection_Time END AS Injection_Time, CASE WHEN isnan(Plasticizing_Position) THEN NULL ELSE Plasticizing_Position END AS Plasticizing_Position, CASE WHEN isnan(Plasticizing_Time) THEN NULL ELSE Plasticizing_Time END AS Plasticizing_Time, CASE WHEN isnan(Switch_Over_Position) THEN NULL ELSE Switch_Over_Position END AS Switch_Over_Position
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
b1 AS (
  SELECT factory, Machine_Name, quantile_cont(Average_Back_Pressure, 0.025) AS lo, quantile_cont(Average_Back_Pressure, 0.975) AS hi
  FROM s0 GROUP BY factory, Machine_Name
),
s1 AS (
  SELECT s0.* FROM s0 JOIN b1
    ON s0.factory = b1.factory AND s0.Machine_Name IS NOT DISTINCT FROM b1.Machine_Name
  WHERE Average_Back_Pressure BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b2 AS (
  SELECT factory, Machine_Name, quantile_cont(Average_Screw_RPM, 0.025) AS lo, quantile_cont(Average_Screw_RPM, 0.975) AS hi
  FROM s1 GROUP BY factory, Machine_Name
),
s2 AS (
  SELECT s1.* FROM s1 JOIN b2
    ON s1.factory = b2.factory AND s1.Machine_Name IS NOT DISTINCT FROM b2.Machine_Name
  WHERE Average_Screw_RPM BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b3 AS (
  SELECT factory, Machine_Name, quantile_cont(Clamp_Close_Time, 0.025) AS lo, quantile_cont(Clamp_Close_Time, 0.975) AS hi
  FROM s2 GROUP BY factory, Machine_Name
),
s3 AS (
  SELECT s2.* FROM s2 JOIN b3
    ON s2.factory = b3.factory AND s2.Machine_Name IS NOT DISTINCT FROM b3.Machine_Name
  WHERE Clamp_Close_Time BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b4 AS (
  SELECT factory, Machine_Name, quantile_cont(Clamp_Open_Position, 0.025) AS lo, quantile_cont(Clamp_Open_Position, 0.975) AS hi
  FROM s3 GROUP BY factory, Machine_Name
),
s4 AS (
  SELECT s3.* FROM s3 JOIN b4
    ON s3.factory = b4.factory AND s3.Machine_Name IS NOT DISTINCT FROM b4.Machine_Name
  WHERE Clamp_Open_Position BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b5 AS (
  SELECT factory, Machine_Name, quantile_cont(Cushion_Position, 0.025) AS lo, quantile_cont(Cushion_Position, 0.975) AS hi
  FROM s4 GROUP BY factory, Machine_Name
),
s5 AS (
  SELECT s4.* FROM s4 JOIN b5
    ON s4.factory = b5.factory AND s4.Machine_Name IS NOT DISTINCT FROM b5.Machine_Name
  WHERE Cushion_Position BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b6 AS (
  SELECT factory, Machine_Name, quantile_cont(Cycle_Time, 0.025) AS lo, quantile_cont(Cycle_Time, 0.975) AS hi
  FROM s5 GROUP BY factory, Machine_Name
),
s6 AS (
  SELECT s5.* FROM s5 JOIN b6
    ON s5.factory = b6.factory AND s5.Machine_Name IS NOT DISTINCT FROM b6.Machine_Name
  WHERE Cycle_Time BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b7 AS (
  SELECT factory, Machine_Name, quantile_cont(Filling_Time, 0.025) AS lo, quantile_cont(Filling_Time, 0.975) AS hi
  FROM s6 GROUP BY factory, Machine_Name
),
s7 AS (
  SELECT s6.* FROM s6 JOIN b7
    ON s6.factory = b7.factory AND s6.Machine_Name IS NOT DISTINCT FROM b7.Machine_Name
  WHERE Filling_Time BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b8 AS (
  SELECT factory, Machine_Name, quantile_cont(Injection_Time, 0.025) AS lo, quantile_cont(Injection_Time, 0.975) AS hi
  FROM s7 GROUP BY factory, Machine_Name
),
s8 AS (
  SELECT s7.* FROM s7 JOIN b8
    ON s7.factory = b8.factory AND s7.Machine_Name IS NOT DISTINCT FROM b8.Machine_Name
  WHERE Injection_Time BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b9 AS (
  SELECT factory, Machine_Name, quantile_cont(Plasticizing_Position, 0.025) AS lo, quantile_cont(Plasticizing_Position, 0.975) AS hi
  FROM s8 GROUP BY factory, Machine_Name
),
s9 AS (
  SELECT s8.* FROM s8 JOIN b9
    ON s8.factory = b9.factory AND s8.Machine_Name IS NOT DISTINCT FROM b9.Machine_Name
  WHERE Plasticizing_Position BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b10 AS (
  SELECT factory, Machine_Name, quantile_cont(Plasticizing_Time, 0.025) AS lo, quantile_cont(Plasticizing_Time, 0.975) AS hi
  FROM s9 GROUP BY factory, Machine_Name
),
s10 AS (
  SELECT s9.* FROM s9 JOIN b10
    ON s9.factory = b10.factory AND s9.Machine_Name IS NOT DISTINCT FROM b10.Machine_Name
  WHERE Plasticizing_Time BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
),
b11 AS (
  SELECT factory, Machine_Name, quantile_cont(Switch_Over_Position, 0.025) AS lo, quantile_cont(Switch_Over_Position, 0.975) AS hi
  FROM s10 GROUP BY factory, Machine_Name
),
s11 AS (
  SELECT s10.* FROM s10 JOIN b11
    ON s10.factory = b11.factory AND s10.Machine_Name IS NOT DISTINCT FROM b11.Machine_Name
  WHERE Switch_Over_Position BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)
)
SELECT * FROM s11
