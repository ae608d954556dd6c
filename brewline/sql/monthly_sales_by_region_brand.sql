WITH fact AS (SELECT billing_date, customer_id AS outlet_id, material_id, sum(quantity) AS total_units, sum(net_value) AS total_net_value
              FROM repaired GROUP BY ALL),
brands AS (SELECT product_id, min(brand) AS brand FROM dim_product GROUP BY product_id)
SELECT strftime(f.billing_date, '%Y-%m') AS month, o.region, b.brand,
       sum(f.total_units)::DECIMAL(38,3) AS total_units, sum(f.total_net_value)::DECIMAL(38,2) AS total_net_value
FROM fact f LEFT JOIN dim_outlet o ON o.outlet_id = f.outlet_id LEFT JOIN brands b ON b.product_id = f.material_id
GROUP BY 1, 2, 3
