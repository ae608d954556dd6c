WITH b AS (SELECT DISTINCT billing_doc, material_id FROM invoices WHERE material_id IS NOT NULL),
n AS (SELECT material_id, count(*) AS n FROM b GROUP BY material_id),
p AS (SELECT x.material_id AS material_a, y.material_id AS material_b, count(*) AS invoices_both
      FROM b x JOIN b y ON x.billing_doc = y.billing_doc AND x.material_id < y.material_id GROUP BY ALL)
SELECT material_a, material_b, invoices_both, a.n AS invoices_a, c.n AS invoices_b,
       invoices_both::DOUBLE * (SELECT count(DISTINCT billing_doc) FROM b) / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN n a ON a.material_id = material_a JOIN n c ON c.material_id = material_b
