SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY billing_doc, line_item ORDER BY
    changed_date DESC NULLS LAST, client ASC NULLS LAST, billing_type ASC NULLS LAST, billing_date ASC NULLS LAST,
    created_date ASC NULLS LAST, changed_date ASC NULLS LAST, customer_id ASC NULLS LAST, material_id ASC NULLS LAST,
    plant ASC NULLS LAST, distribution_channel ASC NULLS LAST, division ASC NULLS LAST, vendor_id ASC NULLS LAST,
    quantity ASC NULLS LAST, unit_of_measure ASC NULLS LAST, net_value ASC NULLS LAST, tax_amount ASC NULLS LAST,
    currency ASC NULLS LAST, unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST, payment_terms ASC NULLS LAST,
    order_channel ASC NULLS LAST, loyalty_id ASC NULLS LAST, promo_code ASC NULLS LAST,
    has_data_quality_issues ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM clean_billing)
) WHERE rn = 1
