SELECT outlet_id, outlet_name, street_address, city, region, customer_tier, area_type, account_group,
       created_date, credit_limit, cooler_count, is_exclusive, latitude, longitude
FROM (
  SELECT customer_id AS outlet_id, customer_name AS outlet_name, street_address, city,
    CASE upper(region)
      WHEN 'N CENTRAL' THEN 'North Central' WHEN 'NORTH CENTRAL' THEN 'North Central' WHEN 'NORTH-CENTRAL' THEN 'North Central'
      WHEN 'N. WESTERN' THEN 'North Western' WHEN 'NORTH WESTERN' THEN 'North Western'
      WHEN 'NORTH-WESTERN' THEN 'North Western' WHEN 'NORTHWESTERN' THEN 'North Western'
      WHEN 'SABARAGAMUVA' THEN 'Sabaragamuwa' WHEN 'SABARAGAMUWA' THEN 'Sabaragamuwa'
      WHEN 'UVA' THEN 'Uva' WHEN 'UWA' THEN 'Uva'
      WHEN 'WESTERN' THEN 'Western' WHEN 'WESTERN PROVINCE' THEN 'Western' WHEN 'WESTERN PROV.' THEN 'Western'
      WHEN 'CENTRAL' THEN 'Central' WHEN 'EASTERN' THEN 'Eastern' WHEN 'NORTHERN' THEN 'Northern'
      WHEN 'SOUTHERN' THEN 'Southern' ELSE region END AS region,
    customer_tier, area_type, account_group, created_date, credit_limit, cooler_count, is_exclusive,
    latitude, longitude,
    row_number() OVER (PARTITION BY customer_id ORDER BY created_date DESC NULLS LAST,
      client ASC NULLS LAST, customer_name ASC NULLS LAST, street_address ASC NULLS LAST, city ASC NULLS LAST,
      region ASC NULLS LAST, account_group ASC NULLS LAST, customer_tier ASC NULLS LAST, area_type ASC NULLS LAST,
      created_date ASC NULLS LAST, credit_limit ASC NULLS LAST, cooler_count ASC NULLS LAST,
      is_exclusive ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
      deletion_flag ASC NULLS LAST, is_active ASC NULLS LAST) AS rn
  FROM customers WHERE deletion_flag IS DISTINCT FROM 'X'
) WHERE rn = 1 AND outlet_id IS DISTINCT FROM 'UNKNOWN'
UNION ALL
SELECT 'UNKNOWN', 'Unknown/Unresolved Outlet', NULL, 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
