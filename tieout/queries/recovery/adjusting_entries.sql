WITH gaps AS (
    SELECT txn_id, currency, sum(amount) AS gap
    FROM (
        SELECT DISTINCT txn_id, currency, amount, record_id FROM settlements
        UNION ALL
        SELECT txn_id, currency, -amount, NULL FROM legs WHERE side = 'debit'
    )
    GROUP BY ALL
)

SELECT
    'ADJ-' || txn_id || '/' || currency || suffix AS entry_id,
    'ADJ-' || txn_id || '/' || currency AS txn_id,
    DATE '2026-06-30' AS date,
    if((side = 'debit') = (gap > 0), 'bank', 'suspense:' || lower(status)) AS account,
    side,
    abs(gap)::DECIMAL(28, 2) AS amount,
    currency
FROM (
    SELECT *, unnest(['debit', 'credit']) AS side, unnest(['-D', '-C']) AS suffix
    FROM breaks JOIN gaps USING (txn_id)
    WHERE gap <> 0
)
