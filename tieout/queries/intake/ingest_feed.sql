SELECT record_id, txn_id, date, amount, status, currency, received_at FROM records
