SELECT
    txn_id, entry_id, date, account, side, amount,
    (
        SELECT count(*)
        FROM cells_checked AS raw
        WHERE raw.source = 'ledger' AND raw.bad_fields <> '' AND raw.txn_id = legs.txn_id
    ) AS rejected_rows
FROM legs
WHERE txn_id IN (SELECT txn_id FROM transactions WHERE leg_count = 1)
