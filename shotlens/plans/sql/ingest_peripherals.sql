-- Auxiliary-device readings of the last seven days, one row per factory, device and time.
WITH pts AS (
  SELECT factory, _measurement AS device, _time, _field, CASE WHEN regexp_matches(_value, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(_value) AS DOUBLE) END AS v
  FROM peripherals WHERE _time > TIMESTAMP '2026-09-24 00:00:00'
)
SELECT factory, device, _time,
       max(v) FILTER (WHERE _field = 'supply_temp') AS supply_temp, max(v) FILTER (WHERE _field = 'return_temp') AS return_temp, max(v) FILTER (WHERE _field = 'flow_lpm') AS flow_lpm, max(v) FILTER (WHERE _field = 'dew_point') AS dew_point, max(v) FILTER (WHERE _field = 'hopper_temp') AS hopper_temp, max(v) FILTER (WHERE _field = 'air_flow') AS air_flow
FROM pts GROUP BY factory, device, _time
