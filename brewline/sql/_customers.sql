SELECT
  trim(MANDT, ' ') AS client, trim(KUNNR, ' ') AS customer_id, trim(NAME1, ' ') AS customer_name,
  trim(STRAS, ' ') AS street_address, trim(ORT01, ' ') AS city, trim(REGIO, ' ') AS region,
  trim(KTOKD, ' ') AS account_group, trim(ZZTIER, ' ') AS customer_tier, trim(ZZAREATYPE, ' ') AS area_type,
  {date:ERDAT} AS created_date,
  TRY_CAST(replace(replace(KLIMK, '.', ''), ',', '.') AS DECIMAL(15,2)) AS credit_limit,
  CASE WHEN regexp_full_match(trim(ZZCOOLERS, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(ZZCOOLERS, ' ') AS INTEGER) END AS cooler_count,
  trim(ZZEXCLUSIVE, ' ') AS is_exclusive,
  TRY_CAST(ZZLAT AS DECIMAL(10,7)) AS latitude, TRY_CAST(ZZLON AS DECIMAL(10,7)) AS longitude,
  trim(LOEVM, ' ') AS deletion_flag, coalesce(trim(LOEVM, ' '), '') = '' AS is_active
FROM customer_master
