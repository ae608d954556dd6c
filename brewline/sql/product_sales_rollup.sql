WITH p AS (SELECT DISTINCT CASE WHEN length(trim(MATNR, ' ')) >= 18 THEN trim(MATNR, ' ') ELSE lpad(trim(MATNR, ' '), 18, '0') END AS product_id FROM material_master),
s AS (SELECT material_id, count(*)::BIGINT AS line_count, sum(quantity) AS q, sum(net_value) AS v FROM invoices GROUP BY material_id)
SELECT p.product_id, coalesce(s.line_count, 0)::BIGINT AS line_count, coalesce(s.q, 0)::DECIMAL(25,3) AS total_quantity,
       coalesce(s.v, 0)::DECIMAL(25,2) AS total_net_value
FROM p LEFT JOIN s ON s.material_id = p.product_id
