SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY synced_timestamp DESC NULLS LAST, sync_id DESC) AS rn
  FROM (
    SELECT *,
      coalesce(NOT regexp_matches(capturedAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$'), false) AS _tz_was_assumed,
      TRY_CAST(CASE WHEN coalesce(NOT regexp_matches(capturedAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$'), false)
                    THEN capturedAt || '+05:30' ELSE capturedAt END AS TIMESTAMPTZ) AS captured_timestamp,
      TRY_CAST(CASE WHEN coalesce(NOT regexp_matches(syncedAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$'), false)
                    THEN syncedAt || 'Z' ELSE syncedAt END AS TIMESTAMPTZ) AS synced_timestamp
    FROM order_rows WHERE syncStatus <> 'PENDING'))
WHERE rn = 1
