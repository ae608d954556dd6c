WITH f AS (
  SELECT 'FKDAT' AS field, FKDAT AS raw, {date:FKDAT} IS NULL AS failed FROM billing_lines
  UNION ALL SELECT 'ERDAT', ERDAT, {date:ERDAT} IS NULL FROM billing_lines
  UNION ALL SELECT 'AEDAT', AEDAT, {date:AEDAT} IS NULL FROM billing_lines
  UNION ALL SELECT 'FKIMG', FKIMG, TRY_CAST(replace(replace(FKIMG, '.', ''), ',', '.') AS DECIMAL(15,3)) IS NULL FROM billing_lines
  UNION ALL SELECT 'NETWR', NETWR, TRY_CAST(replace(replace(NETWR, '.', ''), ',', '.') AS DECIMAL(15,2)) IS NULL FROM billing_lines
  UNION ALL SELECT 'MWSBP', MWSBP, MWSBP NOT IN ('#N/A', 'NULL', '-', 'n/a', '') AND TRY_CAST(replace(replace(MWSBP, '.', ''), ',', '.') AS DECIMAL(15,2)) IS NULL FROM billing_lines
  UNION ALL SELECT 'ZZUNITPRICE', ZZUNITPRICE, TRY_CAST(replace(replace(ZZUNITPRICE, '.', ''), ',', '.') AS DECIMAL(15,2)) IS NULL FROM billing_lines
  UNION ALL SELECT 'ZZDISCPCT', ZZDISCPCT, TRY_CAST(replace(replace(ZZDISCPCT, '.', ''), ',', '.') AS DECIMAL(5,2)) IS NULL FROM billing_lines)
SELECT field, count(*) FILTER (WHERE raw IS NOT NULL AND failed)::BIGINT AS failures,
       min(raw) FILTER (WHERE raw IS NOT NULL AND failed) AS first_failure
FROM f GROUP BY field
