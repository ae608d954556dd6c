SELECT (row_number() OVER (ORDER BY line_count DESC, customer_id::BLOB))::INTEGER AS rank, customer_id, line_count, net_value
FROM (
  SELECT customer_id, count(*)::BIGINT AS line_count, sum(net_value)::DECIMAL(25,2) AS net_value
  FROM invoices
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT outlet_id FROM dim_outlet)
  GROUP BY customer_id
) QUALIFY rank <= 10
