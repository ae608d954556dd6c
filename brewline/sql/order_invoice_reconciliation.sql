SELECT count(*)::BIGINT AS total_orders,
  count(*) FILTER (WHERE sapBillingDoc IS NULL OR sapBillingDoc = '')::BIGINT AS without_reference,
  count(*) FILTER (WHERE NOT (sapBillingDoc IS NULL OR sapBillingDoc = ''))::BIGINT AS with_reference,
  count(*) FILTER (WHERE sapBillingDoc IN (SELECT billing_doc FROM invoices))::BIGINT AS matched,
  (count(*) FILTER (WHERE NOT (sapBillingDoc IS NULL OR sapBillingDoc = ''))
   - count(*) FILTER (WHERE sapBillingDoc IN (SELECT billing_doc FROM invoices)))::BIGINT AS unmatched
FROM orders_clean
