-- Bias-adjusted skewness of the process sensors per factory and machine name.
WITH shots AS (
  SELECT factory, Machine_Name, Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Clamp_open_time, Max_Back_Pressure, Max_Injection_Pressure, Max_Injection_Speed, Max_Screw_RPM, Max_Switch_Over_Pressure, Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7 FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
long AS (SELECT * FROM shots UNPIVOT INCLUDE NULLS (v FOR feature IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Clamp_open_time, Max_Back_Pressure, Max_Injection_Pressure, Max_Injection_Speed, Max_Screw_RPM, Max_Switch_Over_Pressure, Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7))),
vals AS (SELECT factory, Machine_Name, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM long),
mu AS (SELECT factory, Machine_Name, feature, count(x) AS n, avg(x) AS m FROM vals GROUP BY ALL),
mom AS (
  SELECT mu.factory, mu.Machine_Name, mu.feature, mu.n,
         avg(power(x - m, 2)) AS m2, avg(power(x - m, 3)) AS m3
  FROM vals JOIN mu ON vals.factory = mu.factory AND vals.Machine_Name IS NOT DISTINCT FROM mu.Machine_Name
                   AND vals.feature = mu.feature
  GROUP BY mu.factory, mu.Machine_Name, mu.feature, mu.n
)
SELECT factory, Machine_Name, feature, CAST(n AS BIGINT) AS n,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / power(m2, 1.5) END AS skew
FROM mom
