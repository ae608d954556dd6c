SELECT f.file_name, e.name AS header_name, e.col AS expected_column, h.col AS found_column, coalesce(h.col = e.col, false) AS in_place
FROM (SELECT DISTINCT file_name FROM distributor_sheets) f
CROSS JOIN (VALUES ('Distributor Code', 'col_00'), ('Region', 'col_01'), ('Fleet Size', 'col_02'), ('Service Level %', 'col_03'),
            ('Contract Signed', 'col_04'), ('Notes', 'col_05')) e(name, col)
LEFT JOIN LATERAL (
  SELECT c.col FROM (UNPIVOT (SELECT DISTINCT file_name, col_00, col_01, col_02, col_03, col_04, col_05, col_06 FROM distributor_sheets WHERE sheet_row = 5)
                     ON col_00, col_01, col_02, col_03, col_04, col_05, col_06 INTO NAME col VALUE cell) c
  WHERE c.file_name = f.file_name AND lower(trim(c.cell, E' \t\r\n')) = lower(e.name) ORDER BY c.col <> e.col, c.col LIMIT 1) h ON true
