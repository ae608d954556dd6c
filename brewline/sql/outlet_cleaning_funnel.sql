WITH c AS (
  SELECT (SELECT count(*) FROM customers) AS a,
         (SELECT count(*) FROM customers WHERE deletion_flag IS DISTINCT FROM 'X') AS b,
         (SELECT count(*) FROM dim_outlet WHERE outlet_id <> 'UNKNOWN') AS d,
         (SELECT count(*) FROM dim_outlet) AS e)
SELECT step_no::INTEGER AS step_no, step, rows_left::BIGINT AS rows_left, rows_removed::BIGINT AS rows_removed,
       round(100.0 * rows_left / a, 2)::DECIMAL(5,2) AS pct_of_input
FROM c, LATERAL (VALUES (1, 'customer_rows', a, 0), (2, 'not_deleted', b, a - b), (3, 'latest_version', d, b - d),
  (4, 'with_unknown_member', e, d - e)) t(step_no, step, rows_left, rows_removed)
