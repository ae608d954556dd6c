SELECT count(*) FILTER (WHERE NOT m)::BIGINT AS orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE NOT m)::BIGINT AS orphan_customers,
       sum(net_value) FILTER (WHERE NOT m)::DECIMAL(25,2) AS orphan_net_value,
       round(100.0 * count(*) FILTER (WHERE NOT m) / count(*), 2)::DECIMAL(5,2) AS orphan_pct
FROM (SELECT *, coalesce(customer_id IN (SELECT outlet_id FROM dim_outlet), false) AS m FROM invoices)
