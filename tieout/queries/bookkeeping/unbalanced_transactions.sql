SELECT txn_id, leg_count, debits, credits, (debits - credits)::DECIMAL(28, 2) AS difference
FROM transactions
WHERE abs(debits - credits) > 0.01
