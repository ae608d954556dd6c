SELECT billing_type, count(*)::BIGINT AS row_count FROM clean_billing GROUP BY billing_type
