WITH deadlines AS (SELECT txn_id, first_received_at + INTERVAL 1 HOUR AS due_at FROM transactions)

SELECT
    txn_id,
    due_at,
    count(*) AS leg_count,
    sum(if(side = 'debit', amount, 0))::DECIMAL(28, 2) AS debits,
    sum(if(side = 'credit', amount, 0))::DECIMAL(28, 2) AS credits
FROM legs JOIN deadlines USING (txn_id)
WHERE received_at <= due_at AND due_at < (SELECT max(received_at) FROM legs)
GROUP BY txn_id, due_at
HAVING leg_count < 2 OR abs(debits - credits) > 0.01
