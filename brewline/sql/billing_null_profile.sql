SELECT column_name, null_count::BIGINT AS null_count,
       round(100.0 * null_count / (SELECT count(*) FROM clean_billing), 2)::DECIMAL(5,2) AS null_pct
FROM (UNPIVOT (SELECT
  count(*) FILTER (WHERE client IS NULL) AS client, count(*) FILTER (WHERE billing_doc IS NULL) AS billing_doc,
  count(*) FILTER (WHERE line_item IS NULL) AS line_item, count(*) FILTER (WHERE billing_type IS NULL) AS billing_type,
  count(*) FILTER (WHERE billing_date IS NULL) AS billing_date, count(*) FILTER (WHERE created_date IS NULL) AS created_date,
  count(*) FILTER (WHERE changed_date IS NULL) AS changed_date, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE material_id IS NULL) AS material_id, count(*) FILTER (WHERE plant IS NULL) AS plant,
  count(*) FILTER (WHERE distribution_channel IS NULL) AS distribution_channel, count(*) FILTER (WHERE division IS NULL) AS division,
  count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id, count(*) FILTER (WHERE quantity IS NULL) AS quantity,
  count(*) FILTER (WHERE unit_of_measure IS NULL) AS unit_of_measure, count(*) FILTER (WHERE net_value IS NULL) AS net_value,
  count(*) FILTER (WHERE tax_amount IS NULL) AS tax_amount, count(*) FILTER (WHERE currency IS NULL) AS currency,
  count(*) FILTER (WHERE unit_price IS NULL) AS unit_price, count(*) FILTER (WHERE discount_pct IS NULL) AS discount_pct,
  count(*) FILTER (WHERE payment_terms IS NULL) AS payment_terms, count(*) FILTER (WHERE order_channel IS NULL) AS order_channel,
  count(*) FILTER (WHERE loyalty_id IS NULL) AS loyalty_id, count(*) FILTER (WHERE promo_code IS NULL) AS promo_code,
  count(*) FILTER (WHERE has_data_quality_issues IS NULL) AS has_data_quality_issues
  FROM clean_billing) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
