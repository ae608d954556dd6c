SELECT (SELECT count(*) FROM invoices)::BIGINT AS invoice_rows,
  (SELECT count(*) FROM invoices i JOIN customers c ON i.customer_id = c.customer_id)::BIGINT AS raw_join_rows,
  (SELECT count(*) FROM invoices i JOIN dim_outlet d ON i.customer_id = d.outlet_id)::BIGINT AS clean_join_rows,
  ((SELECT count(*) FROM invoices i JOIN customers c ON i.customer_id = c.customer_id)
   - (SELECT count(*) FROM invoices i JOIN dim_outlet d ON i.customer_id = d.outlet_id))::BIGINT AS difference
