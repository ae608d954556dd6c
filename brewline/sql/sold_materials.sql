SELECT DISTINCT product_id FROM dim_product WHERE product_id IN (SELECT material_id FROM invoices)
