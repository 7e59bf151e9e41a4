SELECT record_id, txn_id, date, amount, status, currency, min(received_at) AS first_received_at
FROM records
GROUP BY ALL
