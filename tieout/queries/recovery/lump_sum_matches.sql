WITH payees AS (
    SELECT txn_id, first(account ORDER BY amount DESC, account) AS payee
    FROM legs
    WHERE side = 'credit'
    GROUP BY txn_id
),

groups AS (
    SELECT
        payee,
        posted_date AS date,
        currency,
        count(*) AS txn_count,
        sum(debits)::DECIMAL(28, 2) AS total_amount
    FROM stuck_keys JOIN payees USING (txn_id)
    GROUP BY ALL
    HAVING count(*) >= 2
),

receipts AS (
    SELECT DISTINCT record_id, date, amount, currency FROM settlements ANTI JOIN legs USING (txn_id)
)

SELECT
    groups.*,
    count(*) AS fit_count,
    first(receipts.record_id ORDER BY receipts.date, receipts.record_id) AS record_id
FROM groups JOIN receipts USING (currency)
WHERE receipts.date - groups.date BETWEEN 0 AND 7 AND abs(amount - total_amount) <= 0.01
GROUP BY ALL
