SELECT
    txn_id || '-D' AS entry_id, txn_id, date, debit_account AS account, 'debit' AS side, amount,
    'USD' AS currency
FROM usable_payments
UNION ALL
SELECT txn_id || '-C', txn_id, date, credit_account, 'credit', amount, 'USD' FROM usable_payments
