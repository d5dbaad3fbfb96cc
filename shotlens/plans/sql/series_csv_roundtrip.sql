-- The barrel series rows that a CSV round trip must give back (NaN read back as NULL).
SELECT factory, Machine_Name, "TimeStamp", CASE WHEN isnan(Barrel_Temperature_1) THEN NULL ELSE Barrel_Temperature_1 END AS Barrel_Temperature_1, CASE WHEN isnan(Barrel_Temperature_2) THEN NULL ELSE Barrel_Temperature_2 END AS Barrel_Temperature_2, CASE WHEN isnan(Barrel_Temperature_3) THEN NULL ELSE Barrel_Temperature_3 END AS Barrel_Temperature_3, CASE WHEN isnan(Barrel_Temperature_4) THEN NULL ELSE Barrel_Temperature_4 END AS Barrel_Temperature_4, CASE WHEN isnan(Barrel_Temperature_5) THEN NULL ELSE Barrel_Temperature_5 END AS Barrel_Temperature_5, CASE WHEN isnan(Barrel_Temperature_6) THEN NULL ELSE Barrel_Temperature_6 END AS Barrel_Temperature_6, CASE WHEN isnan(Barrel_Temperature_7) THEN NULL ELSE Barrel_Temperature_7 END AS Barrel_Temperature_7
FROM shot_data WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
