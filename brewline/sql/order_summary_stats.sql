SELECT count(*)::BIGINT AS orders, count(DISTINCT repId)::BIGINT AS reps,
  count(*) FILTER (WHERE _tz_was_assumed)::BIGINT AS assumed_zone_orders,
  min(captured_timestamp) AS first_captured, max(captured_timestamp) AS last_captured,
  min(synced_timestamp) AS first_synced, max(synced_timestamp) AS last_synced
FROM orders_clean
