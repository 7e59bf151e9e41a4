SELECT txn_id, legs, debits AS amount, leg_count >= 2 AND abs(debits - credits) <= 0.01 AS is_sound
FROM transactions
JOIN (
    SELECT
        txn_id,
        list(
            struct_pack(entry_id, txn_id, date, account, side, amount, currency)
            ORDER BY entry_id, date, account, side, amount, currency
        ) AS legs
    FROM legs
    GROUP BY txn_id
) USING (txn_id)
