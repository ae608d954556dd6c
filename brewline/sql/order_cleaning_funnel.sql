WITH c AS (SELECT (SELECT count(*) FROM order_rows) AS a,
                  (SELECT count(*) FROM order_rows WHERE syncStatus <> 'PENDING') AS b,
                  (SELECT count(*) FROM orders_clean) AS d)
SELECT step_no::INTEGER AS step_no, step, rows_left::BIGINT AS rows_left, rows_removed::BIGINT AS rows_removed,
       round(100.0 * rows_left / a, 2)::DECIMAL(5,2) AS pct_of_input
FROM c, LATERAL (VALUES (1, 'landed', a, 0), (2, 'not_pending', b, a - b), (3, 'latest_sync', d, b - d)) t(step_no, step, rows_left, rows_removed)
