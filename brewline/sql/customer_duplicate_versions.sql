SELECT c.*, n.version_count FROM customers c
JOIN (SELECT customer_id, count(*)::BIGINT AS version_count FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) n
  USING (customer_id)
