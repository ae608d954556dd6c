SELECT count(*)::BIGINT AS documents, count(DISTINCT stationId)::BIGINT AS stations,
  count(DISTINCT (stationId, month))::BIGINT AS station_months,
  coalesce(sum(coalesce(len(observations), 0)), 0)::BIGINT AS observations, 1::BIGINT AS batches
FROM weather_docs
