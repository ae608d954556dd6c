SELECT 'fact_billing' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT billing_doc)::BIGINT AS distinct_keys,
       sum(net_value)::DECIMAL(25,2) AS total_net_value FROM invoices
UNION ALL SELECT 'fact_credit_memo', count(*), count(DISTINCT billing_doc), sum(net_value)::DECIMAL(25,2) FROM credit_memos
UNION ALL SELECT 'kna1_customer', count(*), count(DISTINCT customer_id), NULL FROM customers
UNION ALL SELECT 'mara_material', count(*), count(DISTINCT material_id), NULL FROM materials
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM dim_product
UNION ALL SELECT 'dim_distributor', count(*), count(DISTINCT distributor_code), NULL FROM dim_distributor
UNION ALL SELECT 'sfa_orders_clean', count(*), count(DISTINCT orderId), NULL FROM orders_clean
