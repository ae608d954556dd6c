SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE m)::BIGINT AS matched_rows,
       count(*) FILTER (WHERE NOT m)::BIGINT AS orphan_rows,
       round(100.0 * count(*) FILTER (WHERE m) / nullif(count(*), 0), 2)::DECIMAL(5,2) AS coverage_pct,
       count(*) FILTER (WHERE NOT m) = 0 AS passed
FROM (SELECT coalesce(customer_id IN (SELECT outlet_id FROM dim_outlet), false) AS m FROM repaired)
