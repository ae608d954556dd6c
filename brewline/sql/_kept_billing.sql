SELECT * FROM settled_billing
WHERE NOT ((customer_id = 'ZZTEST0001' OR customer_id IS NULL) AND (quantity = 9999 OR quantity IS NULL))
