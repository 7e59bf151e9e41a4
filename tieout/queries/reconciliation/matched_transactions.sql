SELECT txn_id, internal_amount, posted_date, record_id, date AS settled_date, settled_amount
FROM outcomes JOIN transactions USING (txn_id) JOIN settlements USING (txn_id)
WHERE outcomes.status = 'MATCHED'
