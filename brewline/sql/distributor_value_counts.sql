SELECT 'region' AS column_name, region AS value, count(*)::BIGINT AS row_count FROM dim_distributor GROUP BY region
UNION ALL
SELECT 'fleet_size', fleet_size::VARCHAR, count(*)::BIGINT FROM dim_distributor GROUP BY fleet_size
