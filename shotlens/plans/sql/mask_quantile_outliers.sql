-- Fence values outside the 5%-95% quantiles blanked, then min-max scaled per factory and machine name.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", CASE WHEN isnan(Average_Back_Pressure) THEN NULL ELSE Average_Back_Pressure END AS Average_Back_Pressure, CASE WHEN isnan(Average_Screw_RPM) THEN NULL ELSE Average_Screw_RPM END AS Average_Screw_RPM, CASE WHEN isnan(Clamp_Close_Time) THEN NULL ELSE Clamp_Close_Time END AS Clamp_Close_Time, CASE WHEN isnan(Clamp_Open_Position) THEN NULL ELSE Clamp_Open_Position END AS Clamp_Open_Position, CASE WHEN isnan(Cushion_Position) THEN NULL ELSE Cushion_Position END AS Cushion_Position, CASE WHEN isnan(Cycle_Time) THEN NULL ELSE Cycle_Time END AS Cycle_Time, CASE WHEN isnan(Filling_Time) THEN NULL ELSE Filling_Time END AS Filling_Time, CASE WHEN isnan(Injection_Time) THEN NULL ELSE Injection_Time END AS Injection_Time, CASE WHEN isnan(Plasticizing_Position) THEN NULL ELSE Plasticizing_Position END AS Plasticizing_Position, CASE WHEN isnan(Plasticizing_Time) THEN NULL ELSE Plasticizing_Time END AS Plasticizing_Time, CASE WHEN isnan(Switch_Over_Position) THEN NULL ELSE Switch_Over_Position END AS Switch_Over_Position
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
q AS (
  SELECT factory, Machine_Name, quantile_cont(Average_Back_Pressure, 0.05) AS lo_Average_Back_Pressure, quantile_cont(Average_Back_Pressure, 0.95) AS hi_Average_Back_Pressure, quantile_cont(Average_Screw_RPM, 0.05) AS lo_Average_Screw_RPM, quantile_cont(Average_Screw_RPM, 0.95) AS hi_Average_Screw_RPM, quantile_cont(Clamp_Close_Time, 0.05) AS lo_Clamp_Close_Time, quantile_cont(Clamp_Close_Time, 0.95) AS hi_Clamp_Close_Time, quantile_cont(Clamp_Open_Position, 0.05) AS lo_Clamp_Open_Position, quantile_cont(Clamp_Open_Position, 0.95) AS hi_Clamp_Open_Position, quantile_cont(Cushion_Position, 0.05) AS lo_Cushion_Position, quantile_cont(Cushion_Position, 0.95) AS hi_Cushion_Position, quantile_cont(Cycle_Time, 0.05) AS lo_Cycle_Time, quantile_cont(Cycle_Time, 0.95) AS hi_Cycle_Time, quantile_cont(Filling_Time, 0.05) AS lo_Filling_Time, quantile_cont(Filling_Time, 0.95) AS hi_Filling_Time, quantile_cont(Injection_Time, 0.05) AS lo_Injection_Time, quantile_cont(Injection_Time, 0.95) AS hi_Injection_Time, quantile_cont(Plasticizing_Position, 0.05) AS lo_Plasticizing_Position, quantile_cont(Plasticizing_Position, 0.95) AS hi_Plasticizing_Position, quantile_cont(Plasticizing_Time, 0.05) AS lo_Plasticizing_Time, quantile_cont(Plasticizing_Time, 0.95) AS hi_Plasticizing_Time, quantile_cont(Switch_Over_Position, 0.05) AS lo_Switch_Over_Position, quantile_cont(Switch_Over_Position, 0.95) AS hi_Switch_Over_Position
  FROM shots GROUP BY ALL
),
masked AS (
  SELECT s.factory, s.Machine_Name, s.idx, s."TimeStamp",
         CASE WHEN s.Average_Back_Pressure BETWEEN q.lo_Average_Back_Pressure AND q.hi_Average_Back_Pressure THEN s.Average_Back_Pressure END AS Average_Back_Pressure, CASE WHEN s.Average_Screw_RPM BETWEEN q.lo_Average_Screw_RPM AND q.hi_Average_Screw_RPM THEN s.Average_Screw_RPM END AS Average_Screw_RPM, CASE WHEN s.Clamp_Close_Time BETWEEN q.lo_Clamp_Close_Time AND q.hi_Clamp_Close_Time THEN s.Clamp_Close_Time END AS Clamp_Close_Time, CASE WHEN s.Clamp_Open_Position BETWEEN q.lo_Clamp_Open_Position AND q.hi_Clamp_Open_Position THEN s.Clamp_Open_Position END AS Clamp_Open_Position, CASE WHEN s.Cushion_Position BETWEEN q.lo_Cushion_Position AND q.hi_Cushion_Position THEN s.Cushion_Position END AS Cushion_Position, CASE WHEN s.Cycle_Time BETWEEN q.lo_Cycle_Time AND q.hi_Cycle_Time THEN s.Cycle_Time END AS Cycle_Time, CASE WHEN s.Filling_Time BETWEEN q.lo_Filling_Time AND q.hi_Filling_Time THEN s.Filling_Time END AS Filling_Time, CASE WHEN s.Injection_Time BETWEEN q.lo_Injection_Time AND q.hi_Injection_Time THEN s.Injection_Time END AS Injection_Time, CASE WHEN s.Plasticizing_Position BETWEEN q.lo_Plasticizing_Position AND q.hi_Plasticizing_Position THEN s.Plasticizing_Position END AS Plasticizing_Position, CASE WHEN s.Plasticizing_Time BETWEEN q.lo_Plasticizing_Time AND q.hi_Plasticizing_Time THEN s.Plasticizing_Time END AS Plasticizing_Time, CASE WHEN s.Switch_Over_Position BETWEEN q.lo_Switch_Over_Position AND q.hi_Switch_Over_Position THEN s.Switch_Over_Position END AS Switch_Over_Position
  FROM shots s JOIN q ON s.factory = q.factory AND s.Machine_Name IS NOT DISTINCT FROM q.Machine_Name
),
mm AS (
  SELECT factory, Machine_Name, min(Average_Back_Pressure) AS mn_Average_Back_Pressure, max(Average_Back_Pressure) AS mx_Average_Back_Pressure, min(Average_Screw_RPM) AS mn_Average_Screw_RPM, max(Average_Screw_RPM) AS mx_Average_Screw_RPM, min(Clamp_Close_Time) AS mn_Clamp_Close_Time, max(Clamp_Close_Time) AS mx_Clamp_Close_Time, min(Clamp_Open_Position) AS mn_Clamp_Open_Position, max(Clamp_Open_Position) AS mx_Clamp_Open_Position, min(Cushion_Position) AS mn_Cushion_Position, max(Cushion_Position) AS mx_Cushion_Position, min(Cycle_Time) AS mn_Cycle_Time, max(Cycle_Time) AS mx_Cycle_Time, min(Filling_Time) AS mn_Filling_Time, max(Filling_Time) AS mx_Filling_Time, min(Injection_Time) AS mn_Injection_Time, max(Injection_Time) AS mx_Injection_Time, min(Plasticizing_Position) AS mn_Plasticizing_Position, max(Plasticizing_Position) AS mx_Plasticizing_Position, min(Plasticizing_Time) AS mn_Plasticizing_Time, max(Plasticizing_Time) AS mx_Plasticizing_Time, min(Switch_Over_Position) AS mn_Switch_Over_Position, max(Switch_Over_Position) AS mx_Switch_Over_Position
  FROM masked GROUP BY ALL
)
SELECT m.factory, m.Machine_Name, m.idx, m."TimeStamp",
       (m.Average_Back_Pressure - mn_Average_Back_Pressure) / CASE WHEN mx_Average_Back_Pressure - mn_Average_Back_Pressure = 0 THEN 1 ELSE mx_Average_Back_Pressure - mn_Average_Back_Pressure END AS Average_Back_Pressure, (m.Average_Screw_RPM - mn_Average_Screw_RPM) / CASE WHEN mx_Average_Screw_RPM - mn_Average_Screw_RPM = 0 THEN 1 ELSE mx_Average_Screw_RPM - mn_Average_Screw_RPM END AS Average_Screw_RPM, (m.Clamp_Close_Time - mn_Clamp_Close_Time) / CASE WHEN mx_Clamp_Close_Time - mn_Clamp_Close_Time = 0 THEN 1 ELSE mx_Clamp_Close_Time - mn_Clamp_Close_Time END AS Clamp_Close_Time, (m.Clamp_Open_Position - mn_Clamp_Open_Position) / CASE WHEN mx_Clamp_Open_Position - mn_Clamp_Open_Position = 0 THEN 1 ELSE mx_Clamp_Open_Position - mn_Clamp_Open_Position END AS Clamp_Open_Position, (m.Cushion_Position - mn_Cushion_Position) / CASE WHEN mx_Cushion_Position - mn_Cushion_Position = 0 THEN 1 ELSE mx_Cushion_Position - mn_Cushion_Position END AS Cushion_Position, (m.Cycle_Time - mn_Cycle_Time) / CASE WHEN mx_Cycle_Time - mn_Cycle_Time = 0 THEN 1 ELSE mx_Cycle_Time - mn_Cycle_Time END AS Cycle_Time, (m.Filling_Time - mn_Filling_Time) / CASE WHEN mx_Filling_Time - mn_Filling_Time = 0 THEN 1 ELSE mx_Filling_Time - mn_Filling_Time END AS Filling_Time, (m.Injection_Time - mn_Injection_Time) / CASE WHEN mx_Injection_Time - mn_Injection_Time = 0 THEN 1 ELSE mx_Injection_Time - mn_Injection_Time END AS Injection_Time, (m.Plasticizing_Position - mn_Plasticizing_Position) / CASE WHEN mx_Plasticizing_Position - mn_Plasticizing_Position = 0 THEN 1 ELSE mx_Plasticizing_Position - mn_Plasticizing_Position END AS Plasticizing_Position, (m.Plasticizing_Time - mn_Plasticizing_Time) / CASE WHEN mx_Plasticizing_Time - mn_Plasticizing_Time = 0 THEN 1 ELSE mx_Plasticizing_Time - mn_Plasticizing_Time END AS Plasticizing_Time, (m.Switch_Over_Position - mn_Switch_Over_Position) / CASE WHEN mx_Switch_Over_Position - mn_Switch_Over_Position = 0 THEN 1 ELSE mx_Switch_Over_Position - mn_Switch_Over_Position END AS Switch_Over_Position
FROM masked m JOIN mm ON m.factory = mm.factory AND m.Machine_Name IS NOT DISTINCT FROM mm.Machine_Name
