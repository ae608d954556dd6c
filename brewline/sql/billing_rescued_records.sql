SELECT VBELN, POSNR, source_file, _rescued_data AS raw_line FROM billing_lines WHERE _rescued_data IS NOT NULL
