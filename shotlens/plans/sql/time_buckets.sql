-- Fifteen-minute buckets of each barrel series anchored at its first reading, empty buckets kept.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7 FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
),
series AS (
  SELECT factory, Machine_Name, idx, "TimeStamp", sensor, value
  FROM shots UNPIVOT (value FOR sensor IN (Barrel_Temperature_1, Barrel_Temperature_2, Barrel_Temperature_3, Barrel_Temperature_4, Barrel_Temperature_5, Barrel_Temperature_6, Barrel_Temperature_7))
  WHERE value IS NOT NULL AND NOT isnan(value)
),
t0 AS (SELECT factory, Machine_Name, sensor, min("TimeStamp") AS t0 FROM series GROUP BY ALL),
b AS (
  SELECT s.factory, s.Machine_Name, s.sensor,
         CAST(floor((epoch_us(s."TimeStamp") - epoch_us(t0.t0)) / 900000000) AS BIGINT) AS bucket, s.value
  FROM series s JOIN t0 ON s.factory = t0.factory AND s.Machine_Name IS NOT DISTINCT FROM t0.Machine_Name
                       AND s.sensor = t0.sensor
),
agg AS (SELECT factory, Machine_Name, sensor, bucket, count(*) AS n, avg(value) AS mean FROM b GROUP BY ALL),
last AS (SELECT factory, Machine_Name, sensor, max(bucket) AS last FROM agg GROUP BY ALL),
spine AS (
  SELECT l.factory, l.Machine_Name, l.sensor, t0.t0, r.range AS bucket
  FROM last l JOIN t0 ON l.factory = t0.factory AND l.Machine_Name IS NOT DISTINCT FROM t0.Machine_Name
                     AND l.sensor = t0.sensor,
       LATERAL (SELECT range FROM range(0, l.last + 1)) r
)
SELECT s.factory, s.Machine_Name, s.sensor, s.bucket,
       make_timestamp(epoch_us(s.t0) + s.bucket * 900000000) AS bucket_start,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n, a.mean
FROM spine s LEFT JOIN agg a ON s.factory = a.factory AND s.Machine_Name IS NOT DISTINCT FROM a.Machine_Name
                            AND s.sensor = a.sensor AND s.bucket = a.bucket
