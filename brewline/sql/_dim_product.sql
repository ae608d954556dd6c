SELECT CASE WHEN length(trim(MATNR, ' ')) >= 18 THEN trim(MATNR, ' ') ELSE lpad(trim(MATNR, ' '), 18, '0') END AS product_id,
  MATNR AS material_code_raw, MAKTX AS product_description, MATKL AS material_group, MEINS AS base_unit_of_measure,
  ZZBRAND AS brand, ZZCATEGORY AS category, ZZABV AS alcohol_by_volume, ZZPACKML AS package_size_ml,
  ZZPACKTYPE AS package_type, ZZUNITSCASE AS units_per_case, ZZLISTPRICE AS list_price, ZZLAUNCHDATE AS launch_date
FROM material_master
