SELECT DISTINCT product_id, product_description, brand, category FROM dim_product
WHERE product_id NOT IN (SELECT material_id FROM invoices WHERE material_id IS NOT NULL)
