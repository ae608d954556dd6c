SELECT billing_date, customer_id AS outlet_id, material_id, sum(quantity)::DECIMAL(25,3) AS total_units,
       sum(net_value)::DECIMAL(25,2) AS total_net_value, count(DISTINCT billing_doc)::BIGINT AS distinct_billing_docs
FROM repaired GROUP BY billing_date, customer_id, material_id
