-- Most frequent product of the last seven days per factory; with no pattern the route is always 'main'.
WITH p AS (
  SELECT factory, regexp_replace(Additional_Info_1, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS product
  FROM shot_data WHERE "TimeStamp" > TIMESTAMP '2026-09-24 00:00:00'
),
c AS (
  SELECT factory, product, count(*) AS n,
         row_number() OVER (PARTITION BY factory ORDER BY count(*) DESC, product) AS rn
  FROM p WHERE product IS NOT NULL GROUP BY factory, product
)
SELECT f.factory, c.product AS main_product, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count, 'main' AS route
FROM (SELECT DISTINCT factory FROM shot_data) f
LEFT JOIN c ON f.factory = c.factory AND c.rn = 1
