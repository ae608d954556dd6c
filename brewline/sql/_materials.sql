SELECT
  trim(MATNR, ' ') AS material_id, trim(MAKTX, ' ') AS material_description, trim(MATKL, ' ') AS material_group,
  trim(MEINS, ' ') AS base_unit_of_measure, trim(ZZBRAND, ' ') AS brand, trim(ZZCATEGORY, ' ') AS category,
  TRY_CAST(replace(replace(ZZABV, '.', ''), ',', '.') AS DECIMAL(5,2)) AS abv_percentage,
  CASE WHEN regexp_full_match(trim(ZZPACKML, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(ZZPACKML, ' ') AS INTEGER) END AS pack_ml,
  upper(trim(ZZPACKTYPE, ' ')) AS pack_type,
  CASE WHEN regexp_full_match(trim(ZZUNITSCASE, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(ZZUNITSCASE, ' ') AS INTEGER) END AS units_per_case,
  TRY_CAST(replace(replace(ZZLISTPRICE, '.', ''), ',', '.') AS DECIMAL(15,2)) AS list_price,
  {date:ZZLAUNCHDATE} AS launch_date
FROM material_master
