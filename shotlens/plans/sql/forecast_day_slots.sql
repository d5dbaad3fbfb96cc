-- First and last day of the last two days as 96 fifteen-minute slots per machine, first reading per zone.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7 FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" >= TIMESTAMP '2026-09-29 00:00:00' AND "TimeStamp" < TIMESTAMP '2026-10-01 00:00:00'
),
z AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", CAST(substr(sensor, 20) AS INTEGER) AS zone, value
  FROM shots UNPIVOT (value FOR sensor IN (Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7))
  WHERE value IS NOT NULL AND NOT isnan(value)
),
days AS (
  SELECT factory, Machine_Name, CAST(min("TimeStamp") AS DATE) AS first_day, CAST(max("TimeStamp") AS DATE) AS last_day
  FROM z GROUP BY ALL
),
labelled AS (
  SELECT factory, Machine_Name, first_day AS day, 'today' AS suffix FROM days
  UNION ALL SELECT factory, Machine_Name, last_day, 'tommo' FROM days
),
spine AS (SELECT l.*, s.range AS slot FROM labelled l, range(96) s),
slotted AS (
  SELECT *, CAST(z."TimeStamp" AS DATE) AS day,
         CAST(floor((epoch(z."TimeStamp") - epoch(CAST(CAST(z."TimeStamp" AS DATE) AS TIMESTAMP))) / 900) AS BIGINT) AS slot
  FROM z
),
firsts AS (
  SELECT factory, Machine_Name, day, slot, zone, arg_min(value, ("TimeStamp", idx)) AS v
  FROM slotted GROUP BY ALL
)
SELECT s.factory, s.Machine_Name,
       strftime(CAST(s.day AS TIMESTAMP) + s.slot * INTERVAL 15 MINUTE, '%Y-%m-%d_%H:%M:%S_') || s.suffix AS record_key,
       max(f.v) FILTER (WHERE f.zone = 1) AS BarrelTemperature_1, max(f.v) FILTER (WHERE f.zone = 2) AS BarrelTemperature_2, max(f.v) FILTER (WHERE f.zone = 3) AS BarrelTemperature_3, max(f.v) FILTER (WHERE f.zone = 4) AS BarrelTemperature_4, max(f.v) FILTER (WHERE f.zone = 5) AS BarrelTemperature_5, max(f.v) FILTER (WHERE f.zone = 6) AS BarrelTemperature_6, max(f.v) FILTER (WHERE f.zone = 7) AS BarrelTemperature_7
FROM spine s LEFT JOIN firsts f ON s.factory = f.factory AND s.Machine_Name IS NOT DISTINCT FROM f.Machine_Name
                               AND s.day = f.day AND s.slot = f.slot
GROUP BY s.factory, s.Machine_Name, s.day, s.suffix, s.slot
