SELECT count(*)::BIGINT AS distributors, count(DISTINCT distributor_code)::BIGINT AS distinct_codes,
  count(DISTINCT region)::BIGINT AS regions, sum(fleet_size)::BIGINT AS total_fleet,
  round(avg(service_level_pct), 8)::DECIMAL(9,8) AS avg_service_level, min(service_level_pct) AS min_service_level,
  max(service_level_pct) AS max_service_level, min(contract_signed_date) AS first_contract, max(contract_signed_date) AS last_contract
FROM dim_distributor
