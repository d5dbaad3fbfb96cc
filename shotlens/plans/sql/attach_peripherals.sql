-- Each shot with the latest numeric reading of its machine's devices within ten minutes before it.
WITH shots AS (
  SELECT row_number() OVER () AS rid, factory, Machine_Name, idx, "TimeStamp",
         CASE WHEN Machine_Name = '' THEN '25' WHEN Machine_Name IS NULL OR Machine_Name = '6' THEN '06' END AS sfx
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
pts AS (
  SELECT factory, _measurement AS device, _field, _time, max(CASE WHEN regexp_matches(_value, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(_value) AS DOUBLE) END) AS v
  FROM peripherals WHERE CASE WHEN regexp_matches(_value, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(_value) AS DOUBLE) END IS NOT NULL GROUP BY ALL
),
fields AS (
  SELECT * FROM (VALUES ('supply_temp', 'TCU'), ('return_temp', 'TCU'), ('flow_lpm', 'TCU'),
                        ('dew_point', 'DRY'), ('hopper_temp', 'DRY'), ('air_flow', 'DRY')) t(field, prefix)
),
m AS (
  SELECT s.rid, f.field, max_by(p.v, p._time) AS v
  FROM shots s CROSS JOIN fields f
  JOIN pts p ON p.factory = s.factory AND p.device = f.prefix || '-' || s.sfx AND p._field = f.field
            AND p._time <= s."TimeStamp" AND p._time >= s."TimeStamp" - INTERVAL 10 MINUTE
  GROUP BY s.rid, f.field
)
SELECT s.factory, s.Machine_Name, s.idx, s."TimeStamp",
       max(m.v) FILTER (WHERE m.field = 'supply_temp') AS supply_temp, max(m.v) FILTER (WHERE m.field = 'return_temp') AS return_temp, max(m.v) FILTER (WHERE m.field = 'flow_lpm') AS flow_lpm, max(m.v) FILTER (WHERE m.field = 'dew_point') AS dew_point, max(m.v) FILTER (WHERE m.field = 'hopper_temp') AS hopper_temp, max(m.v) FILTER (WHERE m.field = 'air_flow') AS air_flow
FROM shots s LEFT JOIN m ON s.rid = m.rid
GROUP BY s.rid, s.factory, s.Machine_Name, s.idx, s."TimeStamp"
