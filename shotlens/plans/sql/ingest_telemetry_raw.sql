-- Brand-D shot telemetry of the last fifty days pivoted to one row per shot time.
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
raw AS (SELECT * FROM wide WHERE "All_Mold_Number" IS DISTINCT FROM 'NaN')
SELECT factory, _time, "idx", "All_Mold_Number", "Injection_Time", "Machine_Process_Time", "PV_Cooling_Time", "PV_Penalty_Neglect_Monitoring", "Product_Process_Time", "Reservation_Mold_Number", "Screw_Position", "Weighing_Speed" FROM raw
