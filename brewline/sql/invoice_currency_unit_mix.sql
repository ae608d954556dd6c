SELECT strftime(billing_date, '%Y-%m') AS month, currency, unit_of_measure, count(*)::BIGINT AS lines,
       sum(quantity)::DECIMAL(25,3) AS total_quantity, sum(net_value)::DECIMAL(25,2) AS total_net_value
FROM invoices GROUP BY 1, 2, 3
