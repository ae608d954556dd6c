WITH l AS (SELECT d.outlet_id, d.credit_limit, coalesce(net_value, 0) + coalesce(tax_amount, 0) AS amount, billing_date AS start,
                  CASE WHEN regexp_matches(payment_terms, '^Z[0-9]{3}$') THEN payment_terms[2:]::INT ELSE 0 END AS days
           FROM invoices i JOIN dim_outlet d ON i.customer_id = d.outlet_id WHERE d.outlet_id <> 'UNKNOWN' AND billing_date IS NOT NULL),
e AS (SELECT outlet_id, credit_limit, day, sum(amount) AS exposure
      FROM (SELECT outlet_id, credit_limit, amount, unnest(generate_series(start, start + days - 1, INTERVAL 1 DAY))::DATE AS day FROM l WHERE days > 0) GROUP BY ALL)
SELECT outlet_id, credit_limit, max(exposure)::DECIMAL(26,2) AS peak_exposure, arg_max(day, (exposure, -epoch(day))) AS peak_date,
       CASE WHEN credit_limit IS NOT NULL THEN count(*) FILTER (exposure > credit_limit) END AS days_over_limit
FROM e GROUP BY outlet_id, credit_limit
