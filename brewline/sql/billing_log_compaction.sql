SELECT * FROM settled_billing
