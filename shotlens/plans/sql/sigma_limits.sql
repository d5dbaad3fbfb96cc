-- Mean plus or minus two sample deviations per fence sensor, factory and machine name.
WITH shots AS (
  SELECT factory, Machine_Name, Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position FROM shot_data WHERE idx IS DISTINCT FROM 'idx'
),
long AS (SELECT * FROM shots UNPIVOT INCLUDE NULLS (v FOR feature IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position))),
s AS (
  SELECT factory, Machine_Name, feature, avg(CASE WHEN isnan(v) THEN NULL ELSE v END) AS mean, stddev_samp(CASE WHEN isnan(v) THEN NULL ELSE v END) AS std
  FROM long GROUP BY ALL
)
SELECT factory, Machine_Name, feature, mean, std, mean - 2 * std AS lower, mean + 2 * std AS upper FROM s
