-- Rows and share per class of every labelled snapshot and factory.
SELECT snapshot_date, factory, Class, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, factory) AS percent,
       (bool_or(Class = 0) OVER (PARTITION BY snapshot_date, factory)
        AND bool_or(Class = 1) OVER (PARTITION BY snapshot_date, factory)) AS both_classes
FROM labelled_shots
GROUP BY snapshot_date, factory, Class
