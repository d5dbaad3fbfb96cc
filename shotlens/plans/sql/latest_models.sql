-- Newest version per factory, machine, model name and store (NULL times oldest, ties to the largest id).
SELECT factory, machine, model_name, store, model_id, inserted_time, train_rows
FROM (
  SELECT *, row_number() OVER (PARTITION BY factory, machine, model_name, store
                               ORDER BY inserted_time DESC NULLS LAST, model_id DESC) AS rn
  FROM model_store
) WHERE rn = 1
