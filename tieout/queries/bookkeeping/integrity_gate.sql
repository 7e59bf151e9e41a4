SELECT
    *,
    abs(net_amount) <= 0.01 AS is_balanced,
    CASE
        WHEN short_count > 0 OR unbalanced_count > 0 THEN 'BROKEN_TRANSACTION'
        WHEN NOT is_balanced THEN 'BOOKS_OFF'
        ELSE 'ACCEPTED'
    END AS verdict
FROM (
    SELECT
        (SELECT count(*) FROM legs) AS leg_count,
        count(*) AS txn_count,
        count(*) FILTER (transactions.leg_count < 2) AS short_count,
        count(*) FILTER (abs(debits - credits) > 0.01) AS unbalanced_count,
        coalesce(sum(debits) - sum(credits), 0)::DECIMAL(28, 2) AS net_amount
    FROM transactions
)
