SELECT count(*)::BIGINT AS total_rows, count(DISTINCT orderId)::BIGINT AS distinct_orders,
  count(*) FILTER (WHERE syncStatus = 'SYNCED')::BIGINT AS synced_rows,
  count(*) FILTER (WHERE syncStatus = 'PENDING')::BIGINT AS pending_rows,
  count(*) FILTER (WHERE syncStatus IS NOT NULL AND syncStatus NOT IN ('SYNCED', 'PENDING'))::BIGINT AS other_status_rows,
  count(*) FILTER (WHERE syncStatus IS NULL)::BIGINT AS missing_status_rows,
  count(*) FILTER (WHERE _rescued_data IS NOT NULL)::BIGINT AS malformed_rows,
  count(*) FILTER (WHERE capturedAt IS NOT NULL AND NOT regexp_matches(capturedAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$'))::BIGINT AS no_offset_rows
FROM order_rows
