SELECT trim(col_00, ' ') AS distributor_code, trim(col_01, ' ') AS region,
  CASE WHEN regexp_full_match(trim(col_02, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(col_02, ' ') AS INTEGER) END AS fleet_size,
  TRY_CAST(round(TRY_CAST(replace(replace(col_03, '%', ''), ',', '.') AS DECIMAL(38,16)) / 100, 4) AS DECIMAL(5,4)) AS service_level_pct,
  CASE WHEN regexp_full_match(col_04, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(col_04, '%d/%m/%Y')::DATE END AS contract_signed_date,
  trim(col_05, ' ') AS notes
FROM distributor_sheets
WHERE sheet_row > 5 AND col_00 IS NOT NULL AND col_00 <> '' AND NOT starts_with(col_00, 'TOTAL') AND NOT starts_with(col_00, 'Source:')
