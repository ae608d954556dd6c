SELECT
  trim(MANDT, ' ') AS client, trim(VBELN, ' ') AS billing_doc, trim(POSNR, ' ') AS line_item,
  trim(FKART, ' ') AS billing_type,
  {date:FKDAT} AS billing_date, {date:ERDAT} AS created_date, {date:AEDAT} AS changed_date,
  trim(KUNNR, ' ') AS customer_id,
  CASE WHEN length(trim(MATNR, ' ')) >= 18 THEN trim(MATNR, ' ') ELSE lpad(trim(MATNR, ' '), 18, '0') END AS material_id,
  trim(WERKS, ' ') AS plant, trim(VTWEG, ' ') AS distribution_channel, trim(SPART, ' ') AS division,
  trim(LIFNR, ' ') AS vendor_id,
  TRY_CAST(replace(replace(FKIMG, '.', ''), ',', '.') AS DECIMAL(15,3)) AS quantity,
  nullif(upper(trim(VRKME, ' ')), '') AS unit_of_measure,
  TRY_CAST(replace(replace(NETWR, '.', ''), ',', '.') AS DECIMAL(15,2)) AS net_value,
  TRY_CAST(replace(replace(CASE WHEN MWSBP NOT IN ('#N/A', 'NULL', '-', 'n/a', '') THEN MWSBP END, '.', ''), ',', '.') AS DECIMAL(15,2)) AS tax_amount,
  CASE WHEN upper(trim(WAERK, ' ')) IN ('LKR', 'RS.') THEN 'LKR' ELSE upper(trim(WAERK, ' ')) END AS currency,
  TRY_CAST(replace(replace(ZZUNITPRICE, '.', ''), ',', '.') AS DECIMAL(15,2)) AS unit_price,
  TRY_CAST(replace(replace(ZZDISCPCT, '.', ''), ',', '.') AS DECIMAL(5,2)) AS discount_pct,
  trim(ZTERM, ' ') AS payment_terms, upper(trim(ZZORDCHAN, ' ')) AS order_channel,
  trim(ZZLOYALTY_ID, ' ') AS loyalty_id, trim(ZZPROMO_CODE, ' ') AS promo_code,
  _rescued_data IS NOT NULL AS has_data_quality_issues
FROM billing_lines
