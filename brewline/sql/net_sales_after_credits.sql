WITH u AS (SELECT strftime(billing_date, '%Y-%m') AS month, customer_id, net_value AS iv, NULL::DECIMAL(15,2) AS cv FROM invoices
           UNION ALL
           SELECT strftime(billing_date, '%Y-%m'), customer_id, NULL, net_value FROM credit_memos)
SELECT month, customer_id, coalesce(sum(iv), 0)::DECIMAL(25,2) AS invoice_value, coalesce(sum(cv), 0)::DECIMAL(25,2) AS credit_value,
       (coalesce(sum(iv), 0) - coalesce(sum(cv), 0))::DECIMAL(26,2) AS net_sales
FROM u GROUP BY month, customer_id
