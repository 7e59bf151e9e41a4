WITH floors AS (
    SELECT
        txn_id,
        breaks.status,
        account,
        (break_amount * 100)::HUGEINT AS at_risk,
        (internal_amount * 100)::HUGEINT AS whole,
        at_risk * (sum(amount) * 100)::HUGEINT // whole AS cents,
        at_risk * (sum(amount) * 100)::HUGEINT % whole AS remainder
    FROM breaks JOIN legs USING (txn_id)
    WHERE side = 'debit' AND internal_amount > 0
    GROUP BY txn_id, breaks.status, account, break_amount, internal_amount
),

shares AS (
    SELECT
        account,
        status,
        cents + (
            row_number() OVER (PARTITION BY txn_id ORDER BY remainder DESC, account)
            <= at_risk - sum(cents) OVER (PARTITION BY txn_id)
        )::INTEGER AS share
    FROM floors
    UNION ALL
    SELECT '', status, (break_amount * 100)::HUGEINT
    FROM breaks
    WHERE coalesce(internal_amount, 0) = 0
)

SELECT
    account,
    status,
    count(*) AS break_count,
    (sum(share)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS amount
FROM shares
WHERE share > 0
GROUP BY ALL
