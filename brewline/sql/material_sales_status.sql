SELECT product_id, CASE WHEN product_id IN (SELECT material_id FROM invoices) THEN 'HAS SALES' ELSE 'NO SALES' END AS sales_status
FROM (SELECT DISTINCT product_id FROM dim_product)
