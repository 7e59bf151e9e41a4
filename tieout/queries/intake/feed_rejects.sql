SELECT
    record_id, txn_id, date, amount, status, currency, bad_fields,
    coalesce(txn_id IN (SELECT txn_id FROM stuck_keys), FALSE) AS key_stuck
FROM cells_checked
WHERE source = 'feed' AND bad_fields <> ''
