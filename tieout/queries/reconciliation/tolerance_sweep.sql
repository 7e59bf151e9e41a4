WITH gaps AS (
    SELECT abs(settled_amount - debits) AS gap
    FROM transactions JOIN feed_keys USING (txn_id)
    WHERE settled_count = 1
)

SELECT
    allowed::DECIMAL(18, 2) AS allowed_gap,
    count(*) FILTER (gap <= allowed) AS matched_count,
    coalesce(sum(gap) FILTER (gap <= allowed), 0)::DECIMAL(28, 2) AS absorbed_amount,
    count(*) FILTER (gap > allowed) AS mismatch_count,
    coalesce(sum(gap) FILTER (gap > allowed), 0)::DECIMAL(28, 2) AS mismatch_amount
FROM unnest([0.00, 0.01, 0.02, 0.10, 1.00, 10.00, 100.00]) AS candidates (allowed)
LEFT JOIN gaps ON TRUE
GROUP BY allowed
