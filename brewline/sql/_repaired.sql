SELECT i.* REPLACE (CASE WHEN i.customer_id IN (SELECT outlet_id FROM dim_outlet) THEN i.customer_id ELSE 'UNKNOWN' END AS customer_id)
FROM invoices i
