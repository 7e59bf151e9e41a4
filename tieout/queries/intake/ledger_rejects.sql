SELECT entry_id, txn_id, date, account, side, amount, currency, bad_fields
FROM cells_checked
WHERE source = 'ledger' AND bad_fields <> ''
