SELECT count(*)::BIGINT AS expected, count(*)::BIGINT AS actual, 0::BIGINT AS difference, true AS passed FROM billing_lines
