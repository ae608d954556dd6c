SELECT CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' WHEN customer_id = '0000000000' THEN 'PLACEHOLDER_CUSTOMER_ID'
            WHEN customer_id = '#' THEN 'INVALID_CUSTOMER_ID' ELSE 'CUSTOMER_NOT_IN_MASTER_DATA' END AS reason,
       count(*)::BIGINT AS row_count, count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       sum(net_value)::DECIMAL(25,2) AS net_value
FROM invoices WHERE customer_id IS NULL OR customer_id NOT IN (SELECT outlet_id FROM dim_outlet)
GROUP BY 1
