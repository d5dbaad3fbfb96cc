-- Data-quality profile of the raw shot table per factory.
WITH per AS (
  SELECT factory, count(*) AS rows,
         sum(CASE WHEN idx = 'idx' THEN 1 ELSE 0 END) AS header_rows,
         count(DISTINCT "TimeStamp") AS distinct_timestamps,
         sum(CASE WHEN (idx IS NULL) THEN 1 ELSE 0 END) AS "n_idx",
         sum(CASE WHEN (Machine_Name IS NULL) THEN 1 ELSE 0 END) AS "n_Machine_Name",
         sum(CASE WHEN (Additional_Info_1 IS NULL) THEN 1 ELSE 0 END) AS "n_Additional_Info_1",
         sum(CASE WHEN (Additional_Info_2 IS NULL) THEN 1 ELSE 0 END) AS "n_Additional_Info_2",
         sum(CASE WHEN (Shot_Number IS NULL) THEN 1 ELSE 0 END) AS "n_Shot_Number",
         sum(CASE WHEN (TimeStamp IS NULL) THEN 1 ELSE 0 END) AS "n_TimeStamp",
         sum(CASE WHEN (Average_Back_Pressure IS NULL OR isnan(Average_Back_Pressure)) THEN 1 ELSE 0 END) AS "n_Average_Back_Pressure",
         sum(CASE WHEN (Average_Screw_RPM IS NULL OR isnan(Average_Screw_RPM)) THEN 1 ELSE 0 END) AS "n_Average_Screw_RPM",
         sum(CASE WHEN (Clamp_Close_Time IS NULL OR isnan(Clamp_Close_Time)) THEN 1 ELSE 0 END) AS "n_Clamp_Close_Time",
         sum(CASE WHEN (Clamp_Open_Position IS NULL OR isnan(Clamp_Open_Position)) THEN 1 ELSE 0 END) AS "n_Clamp_Open_Position",
         sum(CASE WHEN (Cushion_Position IS NULL OR isnan(Cushion_Position)) THEN 1 ELSE 0 END) AS "n_Cushion_Position",
         sum(CASE WHEN (Cycle_Time IS NULL OR isnan(Cycle_Time)) THEN 1 ELSE 0 END) AS "n_Cycle_Time",
         sum(CASE WHEN (Filling_Time IS NULL OR isnan(Filling_Time)) THEN 1 ELSE 0 END) AS "n_Filling_Time",
         sum(CASE WHEN (Injection_Time IS NULL OR isnan(Injection_Time)) THEN 1 ELSE 0 END) AS "n_Injection_Time",
         sum(CASE WHEN (Plasticizing_Position IS NULL OR isnan(Plasticizing_Position)) THEN 1 ELSE 0 END) AS "n_Plasticizing_Position",
         sum(CASE WHEN (Plasticizing_Time IS NULL OR isnan(Plasticizing_Time)) THEN 1 ELSE 0 END) AS "n_Plasticizing_Time",
         sum(CASE WHEN (Switch_Over_Position IS NULL OR isnan(Switch_Over_Position)) THEN 1 ELSE 0 END) AS "n_Switch_Over_Position",
         sum(CASE WHEN (Clamp_open_time IS NULL OR isnan(Clamp_open_time)) THEN 1 ELSE 0 END) AS "n_Clamp_open_time",
         sum(CASE WHEN (Max_Back_Pressure IS NULL OR isnan(Max_Back_Pressure)) THEN 1 ELSE 0 END) AS "n_Max_Back_Pressure",
         sum(CASE WHEN (Max_Injection_Pressure IS NULL OR isnan(Max_Injection_Pressure)) THEN 1 ELSE 0 END) AS "n_Max_Injection_Pressure",
         sum(CASE WHEN (Max_Injection_Speed IS NULL OR isnan(Max_Injection_Speed)) THEN 1 ELSE 0 END) AS "n_Max_Injection_Speed",
         sum(CASE WHEN (Max_Screw_RPM IS NULL OR isnan(Max_Screw_RPM)) THEN 1 ELSE 0 END) AS "n_Max_Screw_RPM",
         sum(CASE WHEN (Max_Switch_Over_Pressure IS NULL OR isnan(Max_Switch_Over_Pressure)) THEN 1 ELSE 0 END) AS "n_Max_Switch_Over_Pressure",
         sum(CASE WHEN (Barrel_Temperature_1 IS NULL OR isnan(Barrel_Temperature_1)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_1",
         sum(CASE WHEN (Barrel_Temperature_2 IS NULL OR isnan(Barrel_Temperature_2)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_2",
         sum(CASE WHEN (Barrel_Temperature_3 IS NULL OR isnan(Barrel_Temperature_3)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_3",
         sum(CASE WHEN (Barrel_Temperature_4 IS NULL OR isnan(Barrel_Temperature_4)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_4",
         sum(CASE WHEN (Barrel_Temperature_5 IS NULL OR isnan(Barrel_Temperature_5)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_5",
         sum(CASE WHEN (Barrel_Temperature_6 IS NULL OR isnan(Barrel_Temperature_6)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_6",
         sum(CASE WHEN (Barrel_Temperature_7 IS NULL OR isnan(Barrel_Temperature_7)) THEN 1 ELSE 0 END) AS "n_Barrel_Temperature_7",
         sum(CASE WHEN (Mold_Temperature_1 IS NULL OR isnan(Mold_Temperature_1)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_1",
         sum(CASE WHEN (Mold_Temperature_2 IS NULL OR isnan(Mold_Temperature_2)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_2",
         sum(CASE WHEN (Mold_Temperature_3 IS NULL OR isnan(Mold_Temperature_3)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_3",
         sum(CASE WHEN (Mold_Temperature_4 IS NULL OR isnan(Mold_Temperature_4)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_4",
         sum(CASE WHEN (Mold_Temperature_5 IS NULL OR isnan(Mold_Temperature_5)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_5",
         sum(CASE WHEN (Mold_Temperature_6 IS NULL OR isnan(Mold_Temperature_6)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_6",
         sum(CASE WHEN (Mold_Temperature_7 IS NULL OR isnan(Mold_Temperature_7)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_7",
         sum(CASE WHEN (Mold_Temperature_8 IS NULL OR isnan(Mold_Temperature_8)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_8",
         sum(CASE WHEN (Mold_Temperature_9 IS NULL OR isnan(Mold_Temperature_9)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_9",
         sum(CASE WHEN (Mold_Temperature_10 IS NULL OR isnan(Mold_Temperature_10)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_10",
         sum(CASE WHEN (Mold_Temperature_11 IS NULL OR isnan(Mold_Temperature_11)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_11",
         sum(CASE WHEN (Mold_Temperature_12 IS NULL OR isnan(Mold_Temperature_12)) THEN 1 ELSE 0 END) AS "n_Mold_Temperature_12",
         sum(CASE WHEN (Hopper_Temperature IS NULL OR isnan(Hopper_Temperature)) THEN 1 ELSE 0 END) AS "n_Hopper_Temperature",
         sum(CASE WHEN (Cavity IS NULL OR isnan(Cavity)) THEN 1 ELSE 0 END) AS "n_Cavity",
         sum(CASE WHEN (NGmark IS NULL OR isnan(NGmark)) THEN 1 ELSE 0 END) AS "n_NGmark",
         sum(CASE WHEN (factory IS NULL) THEN 1 ELSE 0 END) AS "n_factory"
  FROM shot_data GROUP BY factory
),
dist AS (
  SELECT factory, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM shot_data) GROUP BY factory
),
profile AS (
  SELECT factory, '*' AS column_name, 'rows' AS metric, rows AS value FROM per
  UNION ALL SELECT factory, '*', 'header_rows', header_rows FROM per
  UNION ALL SELECT per.factory, '*', 'duplicate_rows', rows - distinct_rows FROM per JOIN dist ON per.factory = dist.factory
  UNION ALL SELECT factory, '*', 'distinct_timestamps', distinct_timestamps FROM per
  UNION ALL SELECT factory, '*', 'columns_with_nulls', CASE WHEN "n_idx" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Machine_Name" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Additional_Info_1" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Additional_Info_2" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Shot_Number" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_TimeStamp" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Average_Back_Pressure" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Average_Screw_RPM" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Clamp_Close_Time" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Clamp_Open_Position" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Cushion_Position" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Cycle_Time" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Filling_Time" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Injection_Time" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Plasticizing_Position" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Plasticizing_Time" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Switch_Over_Position" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Clamp_open_time" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Max_Back_Pressure" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Max_Injection_Pressure" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Max_Injection_Speed" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Max_Screw_RPM" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Max_Switch_Over_Pressure" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_1" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_2" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_3" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_4" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_5" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_6" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Barrel_Temperature_7" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_1" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_2" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_3" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_4" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_5" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_6" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_7" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_8" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_9" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_10" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_11" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Mold_Temperature_12" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Hopper_Temperature" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_Cavity" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_NGmark" > 0 THEN 1 ELSE 0 END + CASE WHEN "n_factory" > 0 THEN 1 ELSE 0 END FROM per
  UNION ALL SELECT factory, 'idx', 'nulls', "n_idx" FROM per
  UNION ALL SELECT factory, 'Machine_Name', 'nulls', "n_Machine_Name" FROM per
  UNION ALL SELECT factory, 'Additional_Info_1', 'nulls', "n_Additional_Info_1" FROM per
  UNION ALL SELECT factory, 'Additional_Info_2', 'nulls', "n_Additional_Info_2" FROM per
  UNION ALL SELECT factory, 'Shot_Number', 'nulls', "n_Shot_Number" FROM per
  UNION ALL SELECT factory, 'TimeStamp', 'nulls', "n_TimeStamp" FROM per
  UNION ALL SELECT factory, 'Average_Back_Pressure', 'nulls', "n_Average_Back_Pressure" FROM per
  UNION ALL SELECT factory, 'Average_Screw_RPM', 'nulls', "n_Average_Screw_RPM" FROM per
  UNION ALL SELECT factory, 'Clamp_Close_Time', 'nulls', "n_Clamp_Close_Time" FROM per
  UNION ALL SELECT factory, 'Clamp_Open_Position', 'nulls', "n_Clamp_Open_Position" FROM per
  UNION ALL SELECT factory, 'Cushion_Position', 'nulls', "n_Cushion_Position" FROM per
  UNION ALL SELECT factory, 'Cycle_Time', 'nulls', "n_Cycle_Time" FROM per
  UNION ALL SELECT factory, 'Filling_Time', 'nulls', "n_Filling_Time" FROM per
  UNION ALL SELECT factory, 'Injection_Time', 'nulls', "n_Injection_Time" FROM per
  UNION ALL SELECT factory, 'Plasticizing_Position', 'nulls', "n_Plasticizing_Position" FROM per
  UNION ALL SELECT factory, 'Plasticizing_Time', 'nulls', "n_Plasticizing_Time" FROM per
  UNION ALL SELECT factory, 'Switch_Over_Position', 'nulls', "n_Switch_Over_Position" FROM per
  UNION ALL SELECT factory, 'Clamp_open_time', 'nulls', "n_Clamp_open_time" FROM per
  UNION ALL SELECT factory, 'Max_Back_Pressure', 'nulls', "n_Max_Back_Pressure" FROM per
  UNION ALL SELECT factory, 'Max_Injection_Pressure', 'nulls', "n_Max_Injection_Pressure" FROM per
  UNION ALL SELECT factory, 'Max_Injection_Speed', 'nulls', "n_Max_Injection_Speed" FROM per
  UNION ALL SELECT factory, 'Max_Screw_RPM', 'nulls', "n_Max_Screw_RPM" FROM per
  UNION ALL SELECT factory, 'Max_Switch_Over_Pressure', 'nulls', "n_Max_Switch_Over_Pressure" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_1', 'nulls', "n_Barrel_Temperature_1" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_2', 'nulls', "n_Barrel_Temperature_2" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_3', 'nulls', "n_Barrel_Temperature_3" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_4', 'nulls', "n_Barrel_Temperature_4" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_5', 'nulls', "n_Barrel_Temperature_5" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_6', 'nulls', "n_Barrel_Temperature_6" FROM per
  UNION ALL SELECT factory, 'Barrel_Temperature_7', 'nulls', "n_Barrel_Temperature_7" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_1', 'nulls', "n_Mold_Temperature_1" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_2', 'nulls', "n_Mold_Temperature_2" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_3', 'nulls', "n_Mold_Temperature_3" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_4', 'nulls', "n_Mold_Temperature_4" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_5', 'nulls', "n_Mold_Temperature_5" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_6', 'nulls', "n_Mold_Temperature_6" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_7', 'nulls', "n_Mold_Temperature_7" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_8', 'nulls', "n_Mold_Temperature_8" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_9', 'nulls', "n_Mold_Temperature_9" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_10', 'nulls', "n_Mold_Temperature_10" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_11', 'nulls', "n_Mold_Temperature_11" FROM per
  UNION ALL SELECT factory, 'Mold_Temperature_12', 'nulls', "n_Mold_Temperature_12" FROM per
  UNION ALL SELECT factory, 'Hopper_Temperature', 'nulls', "n_Hopper_Temperature" FROM per
  UNION ALL SELECT factory, 'Cavity', 'nulls', "n_Cavity" FROM per
  UNION ALL SELECT factory, 'NGmark', 'nulls', "n_NGmark" FROM per
  UNION ALL SELECT factory, 'factory', 'nulls', "n_factory" FROM per
)
SELECT factory, column_name, metric, CAST(value AS BIGINT) AS value FROM profile
