WITH c AS (
  SELECT (SELECT count(*) FROM clean_billing) AS raw,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_billing)) AS exact_dedup,
         (SELECT count(*) FROM settled_billing) AS latest_version,
         (SELECT count(*) FROM kept_billing) AS test_exclusion,
         (SELECT count(*) FROM kept_billing WHERE billing_type = 'F2') AS invoices,
         (SELECT count(*) FROM kept_billing WHERE billing_type = 'G2') AS credit_memos,
         (SELECT count(*) FROM kept_billing WHERE billing_type IS NULL OR billing_type NOT IN ('F2', 'G2')) AS other_types)
SELECT step_no::INTEGER AS step_no, step, rows_left::BIGINT AS rows_left, rows_removed::BIGINT AS rows_removed,
       round(100.0 * rows_left / raw, 2)::DECIMAL(5,2) AS pct_of_input
FROM c, LATERAL (VALUES (1, 'raw', raw, 0), (2, 'exact_dedup', exact_dedup, raw - exact_dedup),
  (3, 'latest_version', latest_version, exact_dedup - latest_version),
  (4, 'test_exclusion', test_exclusion, latest_version - test_exclusion), (5, 'invoices', invoices, NULL),
  (6, 'credit_memos', credit_memos, NULL), (7, 'other_types', other_types, NULL)) t(step_no, step, rows_left, rows_removed)
