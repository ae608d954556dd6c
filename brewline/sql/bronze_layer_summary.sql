SELECT 'sap_billing' AS table_name, (SELECT count(*) FROM billing_lines)::BIGINT AS row_count, 1::BIGINT AS batch_count
UNION ALL SELECT 'kna1_customer', (SELECT count(*) FROM customer_master), 1
UNION ALL SELECT 'mara_material', (SELECT count(*) FROM material_master), 1
UNION ALL SELECT 'sfa_orders', (SELECT count(*) FROM order_syncs), 1
UNION ALL SELECT 'distributor_master_raw', (SELECT count(*) FROM distributor_sheets), NULL
UNION ALL SELECT 'weather_raw', (SELECT count(*) FROM weather_docs), 1
UNION ALL SELECT 'holiday_calendar', (SELECT count(*) FROM holiday_calendar), 1
