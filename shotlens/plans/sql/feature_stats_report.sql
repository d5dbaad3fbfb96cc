-- Statistics of every double sensor over each report machine's main product (one and six months).
WITH base AS (
  SELECT factory,
         CASE WHEN Machine_Name = '' THEN 25 ELSE 6 END AS machine,
         regexp_replace(Additional_Info_1, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS product,
         "TimeStamp" AS ts, Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Clamp_open_time, Max_Back_Pressure, Max_Injection_Pressure, Max_Injection_Speed, Max_Screw_RPM, Max_Switch_Over_Pressure, Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7, Mold_Temperature_1, Mold_Temperature_2, Mold_Temperature_3, Mold_Temperature_4, Mold_Temperature_5, Mold_Temperature_6, Mold_Temperature_7, Mold_Temperature_8, Mold_Temperature_9, Mold_Temperature_10, Mold_Temperature_11, Mold_Temperature_12, Hopper_Temperature, Cavity, NGmark
  FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx'
    AND (Machine_Name IS NULL OR Machine_Name NOT IN ('7', '6i'))
    AND "TimeStamp" > TIMESTAMP '2026-04-01 00:00:00'
),
ranked AS (
  SELECT factory, machine, product,
         row_number() OVER (PARTITION BY factory, machine ORDER BY count(*) DESC, product) AS rn
  FROM base
  WHERE product IS NOT NULL AND ts > TIMESTAMP '2026-09-01 00:00:00'
  GROUP BY factory, machine, product
),
horizons AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '2026-09-01 00:00:00'), (6, TIMESTAMP '2026-04-01 00:00:00')) t(horizon_months, since)
),
picked AS (
  SELECT b.*, h.horizon_months
  FROM base b
  JOIN ranked r ON b.factory = r.factory AND b.machine = r.machine AND b.product = r.product AND r.rn = 1
  JOIN horizons h ON b.ts > h.since
),
long AS (
  SELECT * FROM picked UNPIVOT INCLUDE NULLS (v FOR Feature IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Clamp_open_time, Max_Back_Pressure, Max_Injection_Pressure, Max_Injection_Speed, Max_Screw_RPM, Max_Switch_Over_Pressure, Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7, Mold_Temperature_1, Mold_Temperature_2, Mold_Temperature_3, Mold_Temperature_4, Mold_Temperature_5, Mold_Temperature_6, Mold_Temperature_7, Mold_Temperature_8, Mold_Temperature_9, Mold_Temperature_10, Mold_Temperature_11, Mold_Temperature_12, Hopper_Temperature, Cavity, NGmark))
)
SELECT factory, machine, horizon_months, product, Feature,
       CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max,
       DATE '2026-10-01' AS Today
FROM (SELECT *, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM long)
GROUP BY factory, machine, horizon_months, product, Feature
