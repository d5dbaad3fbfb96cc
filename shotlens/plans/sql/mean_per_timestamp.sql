-- Mean of the fence and barrel sensors over shots sharing a timestamp on one machine.
SELECT factory, Machine_Name, "TimeStamp", CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN isnan(Average_Back_Pressure) THEN NULL ELSE Average_Back_Pressure END) AS Average_Back_Pressure, avg(CASE WHEN isnan(Average_Screw_RPM) THEN NULL ELSE Average_Screw_RPM END) AS Average_Screw_RPM, avg(CASE WHEN isnan(Clamp_Close_Time) THEN NULL ELSE Clamp_Close_Time END) AS Clamp_Close_Time, avg(CASE WHEN isnan(Clamp_Open_Position) THEN NULL ELSE Clamp_Open_Position END) AS Clamp_Open_Position, avg(CASE WHEN isnan(Cushion_Position) THEN NULL ELSE Cushion_Position END) AS Cushion_Position, avg(CASE WHEN isnan(Cycle_Time) THEN NULL ELSE Cycle_Time END) AS Cycle_Time, avg(CASE WHEN isnan(Filling_Time) THEN NULL ELSE Filling_Time END) AS Filling_Time, avg(CASE WHEN isnan(Injection_Time) THEN NULL ELSE Injection_Time END) AS Injection_Time, avg(CASE WHEN isnan(Plasticizing_Position) THEN NULL ELSE Plasticizing_Position END) AS Plasticizing_Position, avg(CASE WHEN isnan(Plasticizing_Time) THEN NULL ELSE Plasticizing_Time END) AS Plasticizing_Time, avg(CASE WHEN isnan(Switch_Over_Position) THEN NULL ELSE Switch_Over_Position END) AS Switch_Over_Position, avg(CASE WHEN isnan(Barrel_Temperature_1) THEN NULL ELSE Barrel_Temperature_1 END) AS Barrel_Temperature_1, avg(CASE WHEN isnan(Barrel_Temperature_2) THEN NULL ELSE Barrel_Temperature_2 END) AS Barrel_Temperature_2, avg(CASE WHEN isnan(Barrel_Temperature_3) THEN NULL ELSE Barrel_Temperature_3 END) AS Barrel_Temperature_3, avg(CASE WHEN isnan(Barrel_Temperature_4) THEN NULL ELSE Barrel_Temperature_4 END) AS Barrel_Temperature_4, avg(CASE WHEN isnan(Barrel_Temperature_5) THEN NULL ELSE Barrel_Temperature_5 END) AS Barrel_Temperature_5, avg(CASE WHEN isnan(Barrel_Temperature_6) THEN NULL ELSE Barrel_Temperature_6 END) AS Barrel_Temperature_6, avg(CASE WHEN isnan(Barrel_Temperature_7) THEN NULL ELSE Barrel_Temperature_7 END) AS Barrel_Temperature_7
FROM shot_data WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
GROUP BY factory, Machine_Name, "TimeStamp"
