-- Cleaned shots of the last three days from the raw zone after today's load, one per shot key.
WITH cand AS (
  SELECT "idx", "Machine_Name", "Additional_Info_1", "Additional_Info_2", "Shot_Number", "TimeStamp", "Average_Back_Pressure", "Average_Screw_RPM", "Clamp_Close_Time", "Clamp_Open_Position", "Cushion_Position", "Cycle_Time", "Filling_Time", "Injection_Time", "Plasticizing_Position", "Plasticizing_Time", "Switch_Over_Position", "Clamp_open_time", "Max_Back_Pressure", "Max_Injection_Pressure", "Max_Injection_Speed", "Max_Screw_RPM", "Max_Switch_Over_Pressure", "Barrel_Temperature_1", "Barrel_Temperature_2", "Barrel_Temperature_3", "Barrel_Temperature_4", "Barrel_Temperature_5", "Barrel_Temperature_6", "Barrel_Temperature_7", "Mold_Temperature_1", "Mold_Temperature_2", "Mold_Temperature_3", "Mold_Temperature_4", "Mold_Temperature_5", "Mold_Temperature_6", "Mold_Temperature_7", "Mold_Temperature_8", "Mold_Temperature_9", "Mold_Temperature_10", "Mold_Temperature_11", "Mold_Temperature_12", "Hopper_Temperature", "Cavity", "NGmark", "factory" FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" > TIMESTAMP '2026-09-27 00:00:00'
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "factory", "TimeStamp", "Additional_Info_1", "Machine_Name", "Filling_Time", "Injection_Time", "Barrel_Temperature_1", "Max_Injection_Speed", "Cushion_Position", "Plasticizing_Time" ORDER BY idx, "Additional_Info_2" NULLS FIRST, "Shot_Number" NULLS FIRST, "Average_Back_Pressure" NULLS FIRST, "Average_Screw_RPM" NULLS FIRST, "Clamp_Close_Time" NULLS FIRST, "Clamp_Open_Position" NULLS FIRST, "Cycle_Time" NULLS FIRST, "Plasticizing_Position" NULLS FIRST, "Switch_Over_Position" NULLS FIRST, "Clamp_open_time" NULLS FIRST, "Max_Back_Pressure" NULLS FIRST, "Max_Injection_Pressure" NULLS FIRST, "Max_Screw_RPM" NULLS FIRST, "Max_Switch_Over_Pressure" NULLS FIRST, "Barrel_Temperature_2" NULLS FIRST, "Barrel_Temperature_3" NULLS FIRST, "Barrel_Temperature_4" NULLS FIRST, "Barrel_Temperature_5" NULLS FIRST, "Barrel_Temperature_6" NULLS FIRST, "Barrel_Temperature_7" NULLS FIRST, "Mold_Temperature_1" NULLS FIRST, "Mold_Temperature_2" NULLS FIRST, "Mold_Temperature_3" NULLS FIRST, "Mold_Temperature_4" NULLS FIRST, "Mold_Temperature_5" NULLS FIRST, "Mold_Temperature_6" NULLS FIRST, "Mold_Temperature_7" NULLS FIRST, "Mold_Temperature_8" NULLS FIRST, "Mold_Temperature_9" NULLS FIRST, "Mold_Temperature_10" NULLS FIRST, "Mold_Temperature_11" NULLS FIRST, "Mold_Temperature_12" NULLS FIRST, "Hopper_Temperature" NULLS FIRST, "Cavity" NULLS FIRST, "NGmark" NULLS FIRST) AS rn FROM cand)
  WHERE rn = 1
),
today AS (
  SELECT "idx", "Machine_Name", "Additional_Info_1", "Additional_Info_2", "Shot_Number", "TimeStamp", "Average_Back_Pressure", "Average_Screw_RPM", "Clamp_Close_Time", "Clamp_Open_Position", "Cushion_Position", "Cycle_Time", "Filling_Time", "Injection_Time", "Plasticizing_Position", "Plasticizing_Time", "Switch_Over_Position", "Clamp_open_time", "Max_Back_Pressure", "Max_Injection_Pressure", "Max_Injection_Speed", "Max_Screw_RPM", "Max_Switch_Over_Pressure", "Barrel_Temperature_1", "Barrel_Temperature_2", "Barrel_Temperature_3", "Barrel_Temperature_4", "Barrel_Temperature_5", "Barrel_Temperature_6", "Barrel_Temperature_7", "Mold_Temperature_1", "Mold_Temperature_2", "Mold_Temperature_3", "Mold_Temperature_4", "Mold_Temperature_5", "Mold_Temperature_6", "Mold_Temperature_7", "Mold_Temperature_8", "Mold_Temperature_9", "Mold_Temperature_10", "Mold_Temperature_11", "Mold_Temperature_12", "Hopper_Temperature", "Cavity", "NGmark", "factory" FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM raw_zone_shots z WHERE z."factory" IS NOT DISTINCT FROM f."factory" AND z."TimeStamp" IS NOT DISTINCT FROM f."TimeStamp" AND z."Additional_Info_1" IS NOT DISTINCT FROM f."Additional_Info_1" AND z."Machine_Name" IS NOT DISTINCT FROM f."Machine_Name" AND z."Filling_Time" IS NOT DISTINCT FROM f."Filling_Time" AND z."Injection_Time" IS NOT DISTINCT FROM f."Injection_Time" AND z."Barrel_Temperature_1" IS NOT DISTINCT FROM f."Barrel_Temperature_1" AND z."Max_Injection_Speed" IS NOT DISTINCT FROM f."Max_Injection_Speed" AND z."Cushion_Position" IS NOT DISTINCT FROM f."Cushion_Position" AND z."Plasticizing_Time" IS NOT DISTINCT FROM f."Plasticizing_Time")
),
raw AS (SELECT "idx", "Machine_Name", "Additional_Info_1", "Additional_Info_2", "Shot_Number", "TimeStamp", "Average_Back_Pressure", "Average_Screw_RPM", "Clamp_Close_Time", "Clamp_Open_Position", "Cushion_Position", "Cycle_Time", "Filling_Time", "Injection_Time", "Plasticizing_Position", "Plasticizing_Time", "Switch_Over_Position", "Clamp_open_time", "Max_Back_Pressure", "Max_Injection_Pressure", "Max_Injection_Speed", "Max_Screw_RPM", "Max_Switch_Over_Pressure", "Barrel_Temperature_1", "Barrel_Temperature_2", "Barrel_Temperature_3", "Barrel_Temperature_4", "Barrel_Temperature_5", "Barrel_Temperature_6", "Barrel_Temperature_7", "Mold_Temperature_1", "Mold_Temperature_2", "Mold_Temperature_3", "Mold_Temperature_4", "Mold_Temperature_5", "Mold_Temperature_6", "Mold_Temperature_7", "Mold_Temperature_8", "Mold_Temperature_9", "Mold_Temperature_10", "Mold_Temperature_11", "Mold_Temperature_12", "Hopper_Temperature", "Cavity", "NGmark", "factory" FROM raw_zone_shots UNION ALL SELECT * FROM today),
win AS (
  SELECT "idx", "Machine_Name", "Additional_Info_1", "Additional_Info_2", "Shot_Number", "TimeStamp", "Average_Back_Pressure", "Average_Screw_RPM", "Clamp_Close_Time", "Clamp_Open_Position", "Cushion_Position", "Cycle_Time", "Filling_Time", "Injection_Time", "Plasticizing_Position", "Plasticizing_Time", "Switch_Over_Position", "Clamp_open_time", "Max_Back_Pressure", "Max_Injection_Pressure", "Max_Injection_Speed", "Max_Screw_RPM", "Max_Switch_Over_Pressure", "Barrel_Temperature_1", "Barrel_Temperature_2", "Barrel_Temperature_3", "Barrel_Temperature_4", "Barrel_Temperature_5", "Barrel_Temperature_6", "Barrel_Temperature_7", "factory" FROM raw
  WHERE "TimeStamp" > TIMESTAMP '2026-09-28 00:00:00' AND "TimeStamp" < TIMESTAMP '2026-10-01 00:00:00'
    AND idx IS DISTINCT FROM 'idx'
)
SELECT "idx", "Machine_Name", "Additional_Info_1", "Additional_Info_2", "Shot_Number", "TimeStamp", "Average_Back_Pressure", "Average_Screw_RPM", "Clamp_Close_Time", "Clamp_Open_Position", "Cushion_Position", "Cycle_Time", "Filling_Time", "Injection_Time", "Plasticizing_Position", "Plasticizing_Time", "Switch_Over_Position", "Clamp_open_time", "Max_Back_Pressure", "Max_Injection_Pressure", "Max_Injection_Speed", "Max_Screw_RPM", "Max_Switch_Over_Pressure", "Barrel_Temperature_1", "Barrel_Temperature_2", "Barrel_Temperature_3", "Barrel_Temperature_4", "Barrel_Temperature_5", "Barrel_Temperature_6", "Barrel_Temperature_7", "factory"
FROM (SELECT *, row_number() OVER (PARTITION BY "factory", "TimeStamp", "Additional_Info_1", "Machine_Name", "Filling_Time", "Injection_Time", "Barrel_Temperature_1", "Max_Injection_Speed", "Cushion_Position", "Plasticizing_Time" ORDER BY idx, "Additional_Info_2" NULLS FIRST, "Shot_Number" NULLS FIRST, "Average_Back_Pressure" NULLS FIRST, "Average_Screw_RPM" NULLS FIRST, "Clamp_Close_Time" NULLS FIRST, "Clamp_Open_Position" NULLS FIRST, "Cycle_Time" NULLS FIRST, "Plasticizing_Position" NULLS FIRST, "Switch_Over_Position" NULLS FIRST, "Clamp_open_time" NULLS FIRST, "Max_Back_Pressure" NULLS FIRST, "Max_Injection_Pressure" NULLS FIRST, "Max_Screw_RPM" NULLS FIRST, "Max_Switch_Over_Pressure" NULLS FIRST, "Barrel_Temperature_2" NULLS FIRST, "Barrel_Temperature_3" NULLS FIRST, "Barrel_Temperature_4" NULLS FIRST, "Barrel_Temperature_5" NULLS FIRST, "Barrel_Temperature_6" NULLS FIRST, "Barrel_Temperature_7" NULLS FIRST) AS rn FROM win) WHERE rn = 1
