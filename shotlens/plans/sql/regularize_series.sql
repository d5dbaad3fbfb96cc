-- Barrel series of at least 101 rows with positions and their constant step, if any.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7 FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
),
series AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", sensor, value
  FROM shots UNPIVOT (value FOR sensor IN (Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7))
  WHERE value IS NOT NULL AND NOT isnan(value)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY factory, Machine_Name, sensor) AS n FROM series),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY factory, Machine_Name, sensor ORDER BY "TimeStamp", idx) - 1 AS position,
         epoch_us("TimeStamp") - epoch_us(lag("TimeStamp") OVER (PARTITION BY factory, Machine_Name, sensor
                                                                 ORDER BY "TimeStamp", idx)) AS d
  FROM sized WHERE n >= 101
),
steps AS (SELECT factory, Machine_Name, sensor, min(d) AS lo, max(d) AS hi FROM pos GROUP BY ALL)
SELECT p.factory, p.Machine_Name, p.sensor, CAST(p.position AS BIGINT) AS position, p."TimeStamp", p.value,
       coalesce(lo = hi, true) AS regular, CASE WHEN coalesce(lo = hi, true) THEN lo / 1e6 END AS step_seconds
FROM pos p JOIN steps s ON p.factory = s.factory AND p.Machine_Name IS NOT DISTINCT FROM s.Machine_Name
                       AND p.sensor = s.sensor
