-- Missing fence values filled with the column mean of their factory and machine name.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", CASE WHEN isnan(Average_Back_Pressure) THEN NULL ELSE Average_Back_Pressure END AS Average_Back_Pressure, CASE WHEN isnan(Average_Screw_RPM) THEN NULL ELSE Average_Screw_RPM END AS Average_Screw_RPM, CASE WHEN isnan(Clamp_Close_Time) THEN NULL ELSE Clamp_Close_Time END AS Clamp_Close_Time, CASE WHEN isnan(Clamp_Open_Position) THEN NULL ELSE Clamp_Open_Position END AS Clamp_Open_Position, CASE WHEN isnan(Cushion_Position) THEN NULL ELSE Cushion_Position END AS Cushion_Position, CASE WHEN isnan(Cycle_Time) THEN NULL ELSE Cycle_Time END AS Cycle_Time, CASE WHEN isnan(Filling_Time) THEN NULL ELSE Filling_Time END AS Filling_Time, CASE WHEN isnan(Injection_Time) THEN NULL ELSE Injection_Time END AS Injection_Time, CASE WHEN isnan(Plasticizing_Position) THEN NULL ELSE Plasticizing_Position END AS Plasticizing_Position, CASE WHEN isnan(Plasticizing_Time) THEN NULL ELSE Plasticizing_Time END AS Plasticizing_Time, CASE WHEN isnan(Switch_Over_Position) THEN NULL ELSE Switch_Over_Position END AS Switch_Over_Position
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
mu AS (SELECT factory, Machine_Name, avg(Average_Back_Pressure) AS m_Average_Back_Pressure, avg(Average_Screw_RPM) AS m_Average_Screw_RPM, avg(Clamp_Close_Time) AS m_Clamp_Close_Time, avg(Clamp_Open_Position) AS m_Clamp_Open_Position, avg(Cushion_Position) AS m_Cushion_Position, avg(Cycle_Time) AS m_Cycle_Time, avg(Filling_Time) AS m_Filling_Time, avg(Injection_Time) AS m_Injection_Time, avg(Plasticizing_Position) AS m_Plasticizing_Position, avg(Plasticizing_Time) AS m_Plasticizing_Time, avg(Switch_Over_Position) AS m_Switch_Over_Position FROM shots GROUP BY ALL)
SELECT s.factory, s.Machine_Name, s.idx, s."TimeStamp", coalesce(s.Average_Back_Pressure, mu.m_Average_Back_Pressure) AS Average_Back_Pressure, coalesce(s.Average_Screw_RPM, mu.m_Average_Screw_RPM) AS Average_Screw_RPM, coalesce(s.Clamp_Close_Time, mu.m_Clamp_Close_Time) AS Clamp_Close_Time, coalesce(s.Clamp_Open_Position, mu.m_Clamp_Open_Position) AS Clamp_Open_Position, coalesce(s.Cushion_Position, mu.m_Cushion_Position) AS Cushion_Position, coalesce(s.Cycle_Time, mu.m_Cycle_Time) AS Cycle_Time, coalesce(s.Filling_Time, mu.m_Filling_Time) AS Filling_Time, coalesce(s.Injection_Time, mu.m_Injection_Time) AS Injection_Time, coalesce(s.Plasticizing_Position, mu.m_Plasticizing_Position) AS Plasticizing_Position, coalesce(s.Plasticizing_Time, mu.m_Plasticizing_Time) AS Plasticizing_Time, coalesce(s.Switch_Over_Position, mu.m_Switch_Over_Position) AS Switch_Over_Position
FROM shots s JOIN mu ON s.factory = mu.factory AND s.Machine_Name IS NOT DISTINCT FROM mu.Machine_Name
