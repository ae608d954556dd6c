SELECT stationId, month, retrievedAt, source_file, len(observations)::INTEGER AS observation_count,
  CASE WHEN regexp_full_match(month, '[0-9]{4}-[0-9]{2}') THEN day(last_day(try_strptime(month || '-01', '%Y-%m-%d')::DATE)) END::INTEGER AS days_in_month,
  len(observations) = CASE WHEN regexp_full_match(month, '[0-9]{4}-[0-9]{2}') THEN day(last_day(try_strptime(month || '-01', '%Y-%m-%d')::DATE)) END AS complete
FROM weather_docs
