SELECT count(*)::BIGINT AS total_rows, 1::BIGINT AS batches, count(DISTINCT ingest_date)::BIGINT AS landing_dates,
  count(ZZLOYALTY_ID)::BIGINT AS loyalty_rows, count(ZZPROMO_CODE)::BIGINT AS promo_rows,
  count(_rescued_data)::BIGINT AS rescued_rows
FROM billing_lines
