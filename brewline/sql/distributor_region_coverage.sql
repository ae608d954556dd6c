WITH o AS (SELECT region, count(*) AS outlets FROM dim_outlet GROUP BY region),
v AS (SELECT d.region, sum(r.net_value) AS net_value FROM repaired r JOIN dim_outlet d ON r.customer_id = d.outlet_id GROUP BY d.region),
s AS (SELECT n.region, count(DISTINCT distributor_code) AS distributors, sum(fleet_size) AS fleet_size
      FROM dim_distributor d LEFT JOIN region_names n ON trim(d.region) = n.given GROUP BY n.region),
k AS (SELECT region FROM o UNION SELECT region FROM s)
SELECT k.region, coalesce(outlets, 0)::BIGINT AS outlets, coalesce(net_value, 0)::DECIMAL(25,2) AS net_value,
       coalesce(distributors, 0)::BIGINT AS distributors, coalesce(fleet_size, 0)::BIGINT AS fleet_size
FROM k LEFT JOIN o ON k.region IS NOT DISTINCT FROM o.region LEFT JOIN v ON k.region IS NOT DISTINCT FROM v.region
LEFT JOIN s ON k.region IS NOT DISTINCT FROM s.region
