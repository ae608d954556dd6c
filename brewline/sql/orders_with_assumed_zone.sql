SELECT orderId, repId, capturedAt AS captured_at_raw, captured_timestamp FROM orders_clean WHERE _tz_was_assumed
