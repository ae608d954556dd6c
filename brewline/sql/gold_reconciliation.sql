WITH g AS (SELECT billing_date, customer_id, material_id, sum(quantity) AS tu, sum(net_value) AS tv FROM repaired GROUP BY ALL),
s AS (SELECT count(*) AS n, sum(quantity) AS u, sum(net_value) AS v, count(DISTINCT billing_doc) AS d FROM repaired),
gg AS (SELECT count(*) AS n, sum(tu) AS u, sum(tv) AS v FROM g)
SELECT s.n::BIGINT AS silver_lines, gg.n::BIGINT AS gold_rows, s.u::DECIMAL(38,3) AS silver_units, gg.u::DECIMAL(38,3) AS gold_units,
       s.v::DECIMAL(38,2) AS silver_net_value, gg.v::DECIMAL(38,2) AS gold_net_value, s.d::BIGINT AS silver_documents,
       (coalesce(gg.v, 0) - coalesce(s.v, 0))::DECIMAL(38,2) AS value_difference,
       abs(coalesce(gg.v, 0) - coalesce(s.v, 0)) < 0.01 AND s.u IS NOT DISTINCT FROM gg.u AS passed
FROM s, gg
