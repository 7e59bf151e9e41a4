SELECT 'EXT-' || txn_id AS record_id, txn_id, date, amount, 'settled' AS status, 'USD' AS currency
FROM usable_payments
