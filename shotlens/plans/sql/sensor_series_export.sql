-- One row per shot and fence or barrel sensor with a present value.
SELECT factory, Machine_Name, sensor, "TimeStamp", idx, value
FROM (SELECT factory, Machine_Name, idx, "TimeStamp", Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7 FROM shot_data
      WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL)
UNPIVOT (value FOR sensor IN (Average_Back_Pressure, Average_Screw_RPM, Clamp_Close_Time, Clamp_Open_Position, Cushion_Position, Cycle_Time, Filling_Time, Injection_Time, Plasticizing_Position, Plasticizing_Time, Switch_Over_Position, Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7))
WHERE value IS NOT NULL AND NOT isnan(value)
