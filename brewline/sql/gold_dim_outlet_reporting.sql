SELECT outlet_id, outlet_name, address, city, region, zone, tier, location_type, onboarded_date, credit_limit,
       active_promos_count, loyalty_status, latitude, longitude, is_active
FROM (
  SELECT customer_id AS outlet_id, customer_name AS outlet_name, street_address AS address, city, region,
    account_group AS zone, customer_tier AS tier, area_type AS location_type, created_date AS onboarded_date,
    credit_limit, cooler_count AS active_promos_count, is_exclusive AS loyalty_status, latitude, longitude, is_active,
    row_number() OVER (PARTITION BY customer_id ORDER BY created_date DESC NULLS LAST,
      client ASC NULLS LAST, customer_name ASC NULLS LAST, street_address ASC NULLS LAST, city ASC NULLS LAST,
      region ASC NULLS LAST, account_group ASC NULLS LAST, customer_tier ASC NULLS LAST, area_type ASC NULLS LAST,
      created_date ASC NULLS LAST, credit_limit ASC NULLS LAST, cooler_count ASC NULLS LAST,
      is_exclusive ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
      deletion_flag ASC NULLS LAST, is_active ASC NULLS LAST) AS rn
  FROM customers WHERE deletion_flag IS DISTINCT FROM 'X'
) WHERE rn = 1 AND outlet_id IS DISTINCT FROM 'UNKNOWN'
UNION ALL
SELECT 'UNKNOWN', 'Unknown/Unresolved Outlet', NULL, 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
