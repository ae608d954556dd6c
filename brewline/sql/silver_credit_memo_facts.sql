SELECT * FROM credit_memos
