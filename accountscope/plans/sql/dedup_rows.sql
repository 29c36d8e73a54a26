SELECT DISTINCT * FROM billing_transactions
