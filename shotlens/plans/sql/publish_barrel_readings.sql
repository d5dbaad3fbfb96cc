-- Serving records of the last fifteen days: one map of barrel readings per machine and shot time.
WITH shots AS (
  SELECT *, strftime("TimeStamp", '%Y-%m-%d %H:%M:%S')
            || CASE WHEN microsecond("TimeStamp") % 1000000 <> 0
                    THEN '.' || lpad(CAST(microsecond("TimeStamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS record_key
  FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" >= TIMESTAMP '2026-09-16 00:00:00'
    AND "TimeStamp" < TIMESTAMP '2026-10-01 00:00:00'
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY factory, Machine_Name, record_key
                                 ORDER BY idx, "TimeStamp", Barrel_Temperature_1 NULLS FIRST, Barrel_Temperature_2 NULLS FIRST, Barrel_Temperature_3 NULLS FIRST, Barrel_Temperature_4 NULLS FIRST, Barrel_Temperature_5 NULLS FIRST, Barrel_Temperature_6 NULLS FIRST, Barrel_Temperature_7 NULLS FIRST) AS rn
    FROM shots) WHERE rn = 1
)
SELECT factory, Machine_Name, record_key, "TimeStamp",
       map_from_entries(list_filter([struct_pack(k := 'Barrel_Temperature_1', v := Barrel_Temperature_1), struct_pack(k := 'Barrel_Temperature_2', v := Barrel_Temperature_2), struct_pack(k := 'Barrel_Temperature_3', v := Barrel_Temperature_3), struct_pack(k := 'Barrel_Temperature_4', v := Barrel_Temperature_4), struct_pack(k := 'Barrel_Temperature_5', v := Barrel_Temperature_5), struct_pack(k := 'Barrel_Temperature_6', v := Barrel_Temperature_6), struct_pack(k := 'Barrel_Temperature_7', v := Barrel_Temperature_7)],
                                    lambda e: e.v IS NOT NULL AND NOT isnan(e.v))) AS fields
FROM firsts
