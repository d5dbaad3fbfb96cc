-- Score-log rows of the last fifty days missing from the second store, smallest log_id per key.
WITH src AS (
  SELECT * FROM result_log
  WHERE "TimeStamp" > TIMESTAMP '2026-08-12 00:00:00' AND "TimeStamp" < TIMESTAMP '2026-10-01 00:00:00'
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY factory, Machine_Name, model_name, "TimeStamp" ORDER BY log_id) AS rn
    FROM src) WHERE rn = 1
)
SELECT * FROM firsts f
WHERE NOT EXISTS (
  SELECT 1 FROM replica_log r
  WHERE r.factory IS NOT DISTINCT FROM f.factory AND r.Machine_Name IS NOT DISTINCT FROM f.Machine_Name
    AND r.model_name IS NOT DISTINCT FROM f.model_name AND r."TimeStamp" IS NOT DISTINCT FROM f."TimeStamp")
