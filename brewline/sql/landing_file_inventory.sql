WITH p AS (
  SELECT 'billing_lines' AS table_name, source_file AS path FROM billing_lines
  UNION ALL SELECT 'customer_master', source_file FROM customer_master
  UNION ALL SELECT 'material_master', source_file FROM material_master
  UNION ALL SELECT 'order_syncs', file_name FROM order_syncs
  UNION ALL SELECT 'weather_docs', source_file FROM weather_docs
  UNION ALL SELECT 'holiday_calendar', source_file FROM holiday_calendar
  UNION ALL SELECT 'distributor_sheets', file_name FROM distributor_sheets)
SELECT table_name, coalesce(regexp_extract(path, '^(.*)/[^/]*$', 1), '') AS folder,
       count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS rows
FROM p GROUP BY 1, 2
