WITH v AS (
  SELECT DISTINCT 'FKDAT' AS column_name, FKDAT AS value FROM billing_lines WHERE FKDAT IS NOT NULL
  UNION SELECT DISTINCT 'FKIMG', FKIMG FROM billing_lines WHERE FKIMG IS NOT NULL
  UNION SELECT DISTINCT 'MWSBP', MWSBP FROM billing_lines WHERE MWSBP IS NOT NULL
  UNION SELECT DISTINCT 'WAERK', WAERK FROM billing_lines WHERE WAERK IS NOT NULL
  UNION SELECT DISTINCT 'VRKME', VRKME FROM billing_lines WHERE VRKME IS NOT NULL)
SELECT column_name, value, rank::INTEGER AS rank FROM (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value::BLOB) AS rank FROM v)
WHERE rank <= 20
