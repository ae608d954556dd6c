SELECT sync_id, ingest_date, file_name,
  CASE WHEN json_valid(body) THEN body->>'$.orderId' END AS orderId,
  CASE WHEN json_valid(body) THEN body->>'$.sapBillingDoc' END AS sapBillingDoc,
  CASE WHEN json_valid(body) THEN body->>'$.repId' END AS repId,
  CASE WHEN json_valid(body) THEN body->'$.outlet' END AS outlet,
  CASE WHEN json_valid(body) THEN body->'$.lines' END AS lines,
  CASE WHEN json_valid(body) THEN body->>'$.syncStatus' END AS syncStatus,
  CASE WHEN json_valid(body) THEN body->>'$.capturedAt' END AS capturedAt,
  CASE WHEN json_valid(body) THEN body->>'$.syncedAt' END AS syncedAt,
  CASE WHEN json_valid(body) THEN NULL ELSE body END AS _rescued_data
FROM order_syncs
