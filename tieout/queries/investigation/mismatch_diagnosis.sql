WITH mismatches AS (
    SELECT
        txn_id,
        internal_amount,
        settled_amount,
        credits,
        settlements.currency,
        (internal_amount * 100)::HUGEINT::VARCHAR AS ours,
        (settled_amount * 100)::HUGEINT::VARCHAR AS theirs
    FROM outcomes JOIN transactions USING (txn_id) JOIN settlements USING (txn_id)
    WHERE outcomes.status = 'AMOUNT_MISMATCH'
)

SELECT
    txn_id,
    internal_amount,
    settled_amount,
    (settled_amount - internal_amount)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN abs(internal_amount - credits) > 0.01 THEN 'LEDGER'
        WHEN NOT EXISTS (
            FROM legs WHERE legs.txn_id = mismatches.txn_id AND legs.currency = mismatches.currency
        ) THEN 'CURRENCY'
        WHEN greatest(internal_amount, settled_amount) IN (
            10 * least(internal_amount, settled_amount),
            100 * least(internal_amount, settled_amount)
        ) THEN 'DECIMAL_SHIFT'
        WHEN theirs IN [
            left(ours, i - 1) || ours[i + 1] || ours[i] || ours[i + 2:] FOR i IN range(1, len(ours))
        ] THEN 'SWAPPED_DIGITS'
        WHEN settled_amount BETWEEN 0.97 * internal_amount AND internal_amount THEN 'FEE'
        ELSE 'OTHER'
    END AS cause
FROM mismatches
