SELECT strftime(billing_date, '%Y-%m') AS month, material_id, count(DISTINCT customer_id)::BIGINT AS approx_outlets,
       count(*)::BIGINT AS lines
FROM repaired GROUP BY 1, 2
