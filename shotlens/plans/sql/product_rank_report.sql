-- Shots per product and competition rank per factory, report machine and horizon.
WITH base AS (
  SELECT factory,
         CASE WHEN Machine_Name = '' THEN 25 ELSE 6 END AS machine,
         regexp_replace(Additional_Info_1, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS product,
         "TimeStamp" AS ts
  FROM shot_data
  WHERE idx IS DISTINCT FROM 'idx'
    AND (Machine_Name IS NULL OR Machine_Name NOT IN ('7', '6i'))
),
horizons AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '2026-09-01 00:00:00'), (6, TIMESTAMP '2026-04-01 00:00:00')) t(horizon_months, since)
),
counts AS (
  SELECT factory, machine, horizon_months, product, count(*) AS count
  FROM base JOIN horizons ON base.ts > horizons.since
  WHERE product IS NOT NULL
  GROUP BY factory, machine, horizon_months, product
)
SELECT factory, machine, horizon_months, product, CAST(count AS BIGINT) AS count,
       CAST(rank() OVER (PARTITION BY factory, machine, horizon_months ORDER BY count DESC) AS INTEGER) AS rank
FROM counts
