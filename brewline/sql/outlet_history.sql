SELECT * FROM outlet_history
