-- Cleaned brand-D shots: first row per shot id, parsed shot time, nine numeric sensors, complete rows only.
WITH pts AS (
  SELECT * FROM telemetry
  WHERE _measurement = 'InjMoldNet2' AND _time > TIMESTAMP '2026-08-12 00:00:00'
),
wide AS (
  SELECT factory, _time,
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'idx') AS "idx",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'All_Mold_Number') AS "All_Mold_Number",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'Injection_Time') AS "Injection_Time",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'Machine_Process_Time') AS "Machine_Process_Time",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'PV_Cooling_Time') AS "PV_Cooling_Time",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'PV_Penalty_Neglect_Monitoring') AS "PV_Penalty_Neglect_Monitoring",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'Product_Process_Time') AS "Product_Process_Time",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'Reservation_Mold_Number') AS "Reservation_Mold_Number",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'Screw_Position') AS "Screw_Position",
         max_by(_value, (_stop, _value)) FILTER (WHERE _field = 'Weighing_Speed') AS "Weighing_Speed"
  FROM pts GROUP BY factory, _time
),
raw AS (SELECT * FROM wide WHERE "All_Mold_Number" IS DISTINCT FROM 'NaN'),
win AS (SELECT * FROM raw WHERE _time < TIMESTAMP '2026-10-01 00:00:00'),
first_idx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY factory, idx ORDER BY _time) AS rn FROM win) WHERE rn = 1
),
parsed AS (
  SELECT factory, _time,
         CASE WHEN regexp_matches(idx, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN TRY_CAST(idx AS TIMESTAMP) END AS shot_time,
         CASE WHEN regexp_matches("All_Mold_Number", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("All_Mold_Number") AS DOUBLE) END AS "All_Mold_Number", CASE WHEN regexp_matches("Injection_Time", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("Injection_Time") AS DOUBLE) END AS "Injection_Time", CASE WHEN regexp_matches("Machine_Process_Time", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("Machine_Process_Time") AS DOUBLE) END AS "Machine_Process_Time", CASE WHEN regexp_matches("PV_Cooling_Time", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("PV_Cooling_Time") AS DOUBLE) END AS "PV_Cooling_Time", CASE WHEN regexp_matches("PV_Penalty_Neglect_Monitoring", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("PV_Penalty_Neglect_Monitoring") AS DOUBLE) END AS "PV_Penalty_Neglect_Monitoring", CASE WHEN regexp_matches("Product_Process_Time", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("Product_Process_Time") AS DOUBLE) END AS "Product_Process_Time", CASE WHEN regexp_matches("Reservation_Mold_Number", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("Reservation_Mold_Number") AS DOUBLE) END AS "Reservation_Mold_Number", CASE WHEN regexp_matches("Screw_Position", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("Screw_Position") AS DOUBLE) END AS "Screw_Position", CASE WHEN regexp_matches("Weighing_Speed", '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim("Weighing_Speed") AS DOUBLE) END AS "Weighing_Speed"
  FROM first_idx
),
complete AS (
  SELECT * FROM parsed WHERE shot_time IS NOT NULL AND "All_Mold_Number" IS NOT NULL AND "Injection_Time" IS NOT NULL AND "Machine_Process_Time" IS NOT NULL AND "PV_Cooling_Time" IS NOT NULL AND "PV_Penalty_Neglect_Monitoring" IS NOT NULL AND "Product_Process_Time" IS NOT NULL AND "Reservation_Mold_Number" IS NOT NULL AND "Screw_Position" IS NOT NULL AND "Weighing_Speed" IS NOT NULL
)
SELECT factory, shot_time, "All_Mold_Number", "Injection_Time", "Machine_Process_Time", "PV_Cooling_Time", "PV_Penalty_Neglect_Monitoring", "Product_Process_Time", "Reservation_Mold_Number", "Screw_Position", "Weighing_Speed"
FROM (SELECT *, row_number() OVER (PARTITION BY factory, shot_time ORDER BY _time) AS rn FROM complete) WHERE rn = 1
