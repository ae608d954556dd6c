SELECT count(*)::BIGINT AS total_rows, count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       count(*) FILTER (WHERE deletion_flag = 'X')::BIGINT AS deleted_rows,
       count(*) FILTER (WHERE is_active)::BIGINT AS active_rows,
       count(*) FILTER (WHERE NOT is_active AND deletion_flag IS DISTINCT FROM 'X')::BIGINT AS inactive_other_rows
FROM customers
