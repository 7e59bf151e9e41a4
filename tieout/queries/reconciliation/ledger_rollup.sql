SELECT txn_id, debits AS internal_amount, leg_count FROM transactions
