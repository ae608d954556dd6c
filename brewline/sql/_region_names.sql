-- every delivered region spelling of the feeds beside its standard name
SELECT DISTINCT given, coalesce(CASE
  WHEN upper(given) IN ('N CENTRAL', 'NORTH CENTRAL', 'NORTH-CENTRAL') THEN 'North Central'
  WHEN upper(given) IN ('N. WESTERN', 'NORTH WESTERN', 'NORTH-WESTERN', 'NORTHWESTERN') THEN 'North Western'
  WHEN upper(given) IN ('SABARAGAMUVA', 'SABARAGAMUWA') THEN 'Sabaragamuwa'
  WHEN upper(given) IN ('UVA', 'UWA') THEN 'Uva'
  WHEN upper(given) IN ('WESTERN', 'WESTERN PROVINCE', 'WESTERN PROV.') THEN 'Western'
  WHEN upper(given) IN ('CENTRAL', 'EASTERN', 'NORTHERN', 'SOUTHERN') THEN upper(given[1]) || lower(given[2:]) END, given) AS region
FROM (SELECT trim(REGIO) AS given FROM customer_master UNION SELECT trim(col_01) FROM distributor_sheets UNION SELECT trim(region) FROM station_regions)
WHERE given IS NOT NULL
