-- Production runs per factory and machine name, cut at pauses longer than fifteen minutes.
WITH shots AS (
  SELECT factory, Machine_Name, idx, "TimeStamp" AS ts,
         lag("TimeStamp") OVER (PARTITION BY factory, Machine_Name ORDER BY "TimeStamp", idx) AS prev
  FROM shot_data WHERE idx IS DISTINCT FROM 'idx' AND "TimeStamp" IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END AS brk
  FROM shots
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY factory, Machine_Name ORDER BY ts, idx
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS run_id
  FROM flagged
)
SELECT factory, Machine_Name, CAST(run_id AS INTEGER) AS run_id, min(ts) AS start_time, max(ts) AS end_time,
       CAST(count(*) AS BIGINT) AS rows
FROM numbered GROUP BY factory, Machine_Name, run_id
