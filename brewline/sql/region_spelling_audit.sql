SELECT region AS region_raw,
  CASE upper(region)
    WHEN 'N CENTRAL' THEN 'North Central' WHEN 'NORTH CENTRAL' THEN 'North Central' WHEN 'NORTH-CENTRAL' THEN 'North Central'
    WHEN 'N. WESTERN' THEN 'North Western' WHEN 'NORTH WESTERN' THEN 'North Western'
    WHEN 'NORTH-WESTERN' THEN 'North Western' WHEN 'NORTHWESTERN' THEN 'North Western'
    WHEN 'SABARAGAMUVA' THEN 'Sabaragamuwa' WHEN 'SABARAGAMUWA' THEN 'Sabaragamuwa'
    WHEN 'UVA' THEN 'Uva' WHEN 'UWA' THEN 'Uva'
    WHEN 'WESTERN' THEN 'Western' WHEN 'WESTERN PROVINCE' THEN 'Western' WHEN 'WESTERN PROV.' THEN 'Western'
    WHEN 'CENTRAL' THEN 'Central' WHEN 'EASTERN' THEN 'Eastern' WHEN 'NORTHERN' THEN 'Northern'
    WHEN 'SOUTHERN' THEN 'Southern' ELSE region END AS region_standard,
  CASE WHEN region IS NULL THEN NULL ELSE upper(region) IN ('N CENTRAL','NORTH CENTRAL','NORTH-CENTRAL','N. WESTERN',
    'NORTH WESTERN','NORTH-WESTERN','NORTHWESTERN','SABARAGAMUVA','SABARAGAMUWA','UVA','UWA','WESTERN',
    'WESTERN PROVINCE','WESTERN PROV.','CENTRAL','EASTERN','NORTHERN','SOUTHERN') END AS matched,
  count(*)::BIGINT AS row_count
FROM customers GROUP BY region
