-- Upper alarm limits, zone means, rounded machine means and alarm counts of the last day.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7 FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" >= TIMESTAMP '2026-09-30 00:00:00' AND "TimeStamp" < TIMESTAMP '2026-10-01 00:00:00'
),
z AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", CAST(substr(sensor, 20) AS INTEGER) AS zone, value
  FROM shots UNPIVOT (value FOR sensor IN (Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7))
  WHERE value IS NOT NULL AND NOT isnan(value)
),
lim AS (
  SELECT factory, Machine_Name, zone,
         round_even(quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)), 0) AS upper_limit,
         avg(value) AS zone_mean
  FROM z GROUP BY ALL
),
mm AS (SELECT factory, Machine_Name, round_even(avg(zone_mean), 0) AS machine_mean FROM lim GROUP BY ALL),
al AS (
  SELECT z.factory, z.Machine_Name, z.zone, count(*) FILTER (WHERE z.value > l.upper_limit) AS alarms
  FROM z JOIN lim l ON z.factory = l.factory AND z.Machine_Name IS NOT DISTINCT FROM l.Machine_Name AND z.zone = l.zone
  GROUP BY ALL
)
SELECT l.factory, l.Machine_Name, l.zone, l.upper_limit, l.zone_mean, m.machine_mean, CAST(a.alarms AS BIGINT) AS alarms
FROM lim l
JOIN mm m ON l.factory = m.factory AND l.Machine_Name IS NOT DISTINCT FROM m.Machine_Name
JOIN al a ON l.factory = a.factory AND l.Machine_Name IS NOT DISTINCT FROM a.Machine_Name AND l.zone = a.zone
