SELECT * FROM clean_billing
