WITH c AS (SELECT sapBillingDoc AS billing_doc, count(DISTINCT outlet_id) AS n, min(outlet_id) AS outlet_id
           FROM (SELECT sapBillingDoc, trim(outlet->>'$.outletId') AS named FROM orders_clean) o
           JOIN dim_outlet d ON o.named = d.outlet_id AND d.outlet_id <> 'UNKNOWN' GROUP BY 1)
SELECT i.billing_doc, i.line_item, i.customer_id, i.net_value, coalesce(n, 0)::BIGINT AS candidates, CASE WHEN n = 1 THEN c.outlet_id END AS recovered_outlet_id
FROM invoices i LEFT JOIN c ON i.billing_doc = c.billing_doc
WHERE NOT EXISTS (SELECT 1 FROM dim_outlet d WHERE d.outlet_id = i.customer_id)
