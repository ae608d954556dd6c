WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stationId, month ORDER BY TRY_CAST(retrievedAt AS TIMESTAMPTZ) DESC NULLS LAST,
                                 retrievedAt DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM weather_docs) WHERE rn = 1),
days AS (SELECT stationId, station, month, retrievedAt, unnest(observations) AS o FROM latest)
SELECT stationId, station.name AS station_name, TRY_CAST(o.date AS DATE) AS observation_date, o.tempMaxC AS temp_max_c,
       o.tempMinC AS temp_min_c, o.rainMm AS rain_mm, o.humidityPct AS humidity_pct, month, retrievedAt
FROM days WHERE o IS NOT NULL
