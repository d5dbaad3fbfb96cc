-- Complete windows of 100 values of barrel zone 1 and the next value, never touching a bad row.
WITH pos AS (
  SELECT factory, Machine_Name,
         row_number() OVER (PARTITION BY factory, Machine_Name ORDER BY "TimeStamp", idx) - 1 AS p,
         CASE WHEN isnan(Barrel_Temperature_1) THEN NULL ELSE Barrel_Temperature_1 END AS x
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
),
win AS (
  SELECT factory, Machine_Name, p AS start,
         list(x) OVER w AS vals, count(*) OVER w AS cnt, count(x) OVER w AS good
  FROM pos
  WINDOW w AS (PARTITION BY factory, Machine_Name ORDER BY p ROWS BETWEEN CURRENT ROW AND 100 FOLLOWING)
),
windows AS (
  SELECT factory, Machine_Name, CAST(start AS BIGINT) AS start, vals[1:100] AS inputs, vals[101:101] AS targets
  FROM win WHERE cnt = 101 AND good = 101
)
SELECT * FROM windows
