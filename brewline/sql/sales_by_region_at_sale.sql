WITH h AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_date NULLS FIRST) = 1 AS is_first FROM outlet_history),
j AS (SELECT i.*, h.customer_id IS NOT NULL AS known, h.region AS given, h.customer_tier
      FROM invoices i LEFT JOIN h ON i.customer_id = h.customer_id AND CASE WHEN i.billing_date IS NULL THEN is_current
        ELSE (is_first OR h.created_date <= i.billing_date) AND (h.valid_to IS NULL OR i.billing_date < h.valid_to) END)
SELECT strftime(billing_date, '%Y-%m') AS month, CASE WHEN known THEN n.region ELSE 'Unknown' END AS region, customer_tier, count(*) AS lines,
       coalesce(sum(quantity), 0)::DECIMAL(25,3) AS total_units, coalesce(sum(net_value), 0)::DECIMAL(25,2) AS total_net_value
FROM j LEFT JOIN region_names n ON trim(j.given) = n.given GROUP BY ALL
