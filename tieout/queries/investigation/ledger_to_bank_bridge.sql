WITH paid AS (SELECT txn_id, sum(amount) AS paid FROM settlements GROUP BY txn_id),

parts AS (
    SELECT 'LEDGER_TOTAL' AS item, debits AS part FROM transactions
    UNION ALL
    SELECT
        if(status = 'AMOUNT_MISMATCH', if(paid < internal_amount, 'UNDERPAID', 'OVERPAID'), status),
        coalesce(paid, 0) - coalesce(internal_amount, 0)
    FROM outcomes LEFT JOIN paid USING (txn_id)
    UNION ALL
    SELECT 'BANK_TOTAL', paid FROM paid
)

SELECT position, item, count(part) AS key_count, coalesce(sum(part), 0)::DECIMAL(28, 2) AS amount
FROM (
    VALUES
        (1, 'LEDGER_TOTAL'), (2, 'STUCK_UNSETTLED'), (3, 'UNDERPAID'), (4, 'OVERPAID'),
        (5, 'MATCHED'), (6, 'DUPLICATE'), (7, 'EXCESS_CREDIT'), (8, 'BANK_TOTAL')
) AS items (position, item)
LEFT JOIN parts USING (item)
GROUP BY ALL
