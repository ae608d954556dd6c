SELECT customer_id, count(*)::BIGINT AS lines, sum(net_value)::DECIMAL(25,2) AS net_value, max(billing_date) AS last_billing_date
FROM invoices
WHERE customer_id IN (SELECT customer_id FROM customers) AND customer_id NOT IN (SELECT outlet_id FROM dim_outlet)
GROUP BY customer_id
