WITH l AS (SELECT nullif(promo_code, '') AS promo_code, material_id, date_trunc('month', billing_date) AS month, quantity
           FROM invoices WHERE billing_date IS NOT NULL AND material_id IS NOT NULL AND quantity IS NOT NULL),
u AS (SELECT material_id, month, sum(quantity)::DOUBLE / count(*) AS usual FROM l WHERE promo_code IS NULL GROUP BY ALL)
SELECT promo_code, count(*) AS lines, count(usual) AS compared_lines, sum(quantity) FILTER (usual IS NOT NULL)::DECIMAL(25,3) AS actual_units,
       sum(usual) AS expected_units, sum(quantity) FILTER (usual IS NOT NULL)::DOUBLE / nullif(sum(usual), 0) AS uplift
FROM l LEFT JOIN u USING (material_id, month) WHERE promo_code IS NOT NULL GROUP BY promo_code
