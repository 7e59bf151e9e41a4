SELECT
    txn_id,
    bank_txn_id,
    upper(regexp_replace(txn_id, '[^A-Za-z0-9]', '', 'g')) AS folded_key,
    debits AS internal_amount,
    settled_amount,
    abs(debits - settled_amount) <= 0.01 AS amounts_agree
FROM stuck_keys
JOIN stray_keys
    ON upper(regexp_replace(txn_id, '[^A-Za-z0-9]', '', 'g'))
        = upper(regexp_replace(bank_txn_id, '[^A-Za-z0-9]', '', 'g'))
WHERE folded_key <> ''
