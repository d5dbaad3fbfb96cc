-- Newest primary student per machine copied to the replica store at as_of, new ids after the largest id.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY factory, machine ORDER BY inserted_time DESC NULLS LAST, model_id DESC) AS rn
    FROM model_store WHERE store = 'primary' AND model_name = 'kd_student') WHERE rn = 1
)
SELECT (SELECT max(model_id) FROM model_store) + row_number() OVER (ORDER BY factory, machine) AS model_id,
       factory, machine, model_name, 'replica' AS store, TIMESTAMP '2026-10-01 00:00:00' AS inserted_time,
       features, scale_min, scale_max, gamma, rho, support, dual_coef, layers, threshold, train_rows
FROM newest
