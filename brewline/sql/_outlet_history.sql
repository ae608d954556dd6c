SELECT * EXCLUDE (place), lead(created_date) OVER (PARTITION BY customer_id ORDER BY created_date NULLS FIRST) AS valid_to,
       row_number() OVER (PARTITION BY customer_id ORDER BY created_date DESC NULLS LAST) = 1 AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, created_date ORDER BY client NULLS LAST, customer_name NULLS LAST,
        street_address NULLS LAST, city NULLS LAST, region NULLS LAST, account_group NULLS LAST, customer_tier NULLS LAST, area_type NULLS LAST,
        credit_limit NULLS LAST, cooler_count NULLS LAST, is_exclusive NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
        deletion_flag NULLS LAST, is_active NULLS LAST) AS place FROM customers)
WHERE place = 1
