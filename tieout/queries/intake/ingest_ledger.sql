SELECT entry_id, txn_id, date, account, side, amount, currency, received_at FROM legs
