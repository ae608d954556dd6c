WITH o AS (SELECT sapBillingDoc AS billing_doc, lines FROM orders_clean WHERE sapBillingDoc <> ''),
l AS (SELECT billing_doc, trim(line->>'sku') AS sku, TRY_CAST(line->>'qty' AS DECIMAL(15,3)) AS qty
      FROM (SELECT billing_doc, unnest(CAST(lines AS JSON[])) AS line FROM o)),
b AS (SELECT billing_doc, CASE WHEN length(sku) < 18 THEN lpad(sku, 18, '0') ELSE sku END AS material_id, qty AS ordered, NULL AS invoiced FROM l
      UNION ALL SELECT billing_doc, material_id, NULL, quantity FROM invoices WHERE billing_doc IN (SELECT billing_doc FROM o))
SELECT billing_doc, material_id, coalesce(sum(ordered), 0)::DECIMAL(25,3) AS ordered_quantity, coalesce(sum(invoiced), 0)::DECIMAL(25,3) AS invoiced_quantity,
       (coalesce(sum(invoiced), 0) - coalesce(sum(ordered), 0))::DECIMAL(26,3) AS difference
FROM b GROUP BY ALL
