SELECT
    txn_id,
    internal_amount,
    settled_count,
    count(*) AS payout_count,
    sum(amount)::DECIMAL(28, 2) AS paid_amount,
    CASE
        WHEN payout_count = 1 THEN 'RESENT'
        WHEN abs(paid_amount - internal_amount) <= 0.01 THEN 'SPLIT'
        WHEN max(abs(amount - internal_amount)) <= 0.01 THEN 'PAID_AGAIN'
        ELSE 'OTHER'
    END AS cause,
    (paid_amount - internal_amount)::DECIMAL(28, 2) AS overpaid_amount
FROM outcomes JOIN (SELECT DISTINCT txn_id, record_id, amount FROM settlements) USING (txn_id)
WHERE status = 'DUPLICATE'
GROUP BY txn_id, internal_amount, settled_count
