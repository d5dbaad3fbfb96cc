-- Sensors with |Pearson r| above 0.5 against another sensor, with their strongest partner.
WITH shots AS (
  SELECT row_number() OVER () AS rid, factory, Machine_Name, Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Clamp_open_time, Max_Back_Pressure, Max_Injection_Pressure, Max_Injection_Speed, Max_Screw_RPM, Max_Switch_Over_Pressure
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
long AS (SELECT * FROM shots UNPIVOT INCLUDE NULLS (v FOR feature IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Clamp_open_time, Max_Back_Pressure, Max_Injection_Pressure, Max_Injection_Speed, Max_Screw_RPM, Max_Switch_Over_Pressure))),
vals AS (SELECT rid, factory, Machine_Name, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM long),
positions AS (SELECT * FROM (VALUES ('Average_Back_Pressure', 0), ('Average_Screw_RPM', 1), ('Clamp_Close_Time', 2), ('Clamp_Open_Position', 3), ('Cushion_Position', 4), ('Cycle_Time', 5), ('Filling_Time', 6), ('Injection_Time', 7), ('Plasticizing_Position', 8), ('Plasticizing_Time', 9), ('Switch_Over_Position', 10), ('Clamp_open_time', 11), ('Max_Back_Pressure', 12), ('Max_Injection_Pressure', 13), ('Max_Injection_Speed', 14), ('Max_Screw_RPM', 15), ('Max_Switch_Over_Pressure', 16)) t(name, pos)),
pairs AS (
  SELECT a.factory, a.Machine_Name, a.feature, b.feature AS partner,
         count(a.x * b.x) AS n, corr(a.x, b.x) AS r
  FROM vals a JOIN vals b ON a.rid = b.rid AND a.feature <> b.feature
  GROUP BY a.factory, a.Machine_Name, a.feature, b.feature
),
clean AS (
  SELECT p.*, q.pos AS ppos,
         CASE WHEN n < 2 OR r IS NULL OR isnan(r) THEN NULL ELSE r END AS rr
  FROM pairs p JOIN positions q ON p.partner = q.name
),
best AS (
  SELECT factory, Machine_Name, feature, partner, rr AS r,
         row_number() OVER (PARTITION BY factory, Machine_Name, feature ORDER BY abs(rr) DESC, ppos) AS rn
  FROM clean WHERE abs(rr) > 0.5
)
SELECT factory, Machine_Name, feature, partner, r FROM best WHERE rn = 1
