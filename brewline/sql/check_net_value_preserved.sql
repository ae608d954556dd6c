SELECT b.n::BIGINT AS before_rows, a.n::BIGINT AS after_rows, (a.n - b.n)::BIGINT AS row_difference,
       b.v::DECIMAL(25,2) AS before_value, a.v::DECIMAL(25,2) AS after_value,
       (coalesce(a.v, 0) - coalesce(b.v, 0))::DECIMAL(26,2) AS value_difference,
       abs(coalesce(a.v, 0) - coalesce(b.v, 0)) < 0.01 AS passed
FROM (SELECT count(*) AS n, sum(net_value) AS v FROM invoices) b, (SELECT count(*) AS n, sum(net_value) AS v FROM repaired) a
