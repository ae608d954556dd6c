WITH s AS (SELECT r.billing_date AS sales_date, d.region, sum(r.quantity) AS units FROM repaired r JOIN dim_outlet d ON r.customer_id = d.outlet_id GROUP BY ALL),
w AS (SELECT stationId, month, retrievedAt, observations FROM weather_docs QUALIFY retrievedAt = max(retrievedAt) OVER (PARTITION BY stationId, month)),
o AS (SELECT stationId, TRY_CAST(ob.date AS DATE) AS sales_date, ob FROM (SELECT stationId, unnest(observations) AS ob FROM w)),
t AS (SELECT stationId, sales_date, max(ob.rainMm) FILTER (NOT isnan(ob.rainMm)) AS rain, max(ob.tempMaxC) FILTER (NOT isnan(ob.tempMaxC)) AS heat
      FROM o WHERE sales_date IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT stationId, n.region FROM station_regions r JOIN region_names n ON trim(r.region) = n.given),
a AS (SELECT sales_date, region, avg(rain) AS avg_rain_mm, max(heat) AS max_temp_c FROM t JOIN g USING (stationId) GROUP BY ALL)
SELECT coalesce(s.sales_date, a.sales_date) AS sales_date, coalesce(s.region, a.region) AS region, coalesce(units, 0)::DECIMAL(38,3) AS total_units, avg_rain_mm, max_temp_c
FROM s FULL JOIN a ON s.sales_date = a.sales_date AND s.region = a.region
