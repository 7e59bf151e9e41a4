WITH keys AS (
    SELECT
        txn_id,
        strftime(min(date), '%Y-%m') AS first_month,
        if(regexp_matches(txn_id, '^[A-Z0-9]{3}-'), left(txn_id, 3), 'OTHER') AS prefix
    FROM typed_rows
    GROUP BY txn_id
)

SELECT
    coalesce(first_month, '*') AS month,
    coalesce(prefix, '*') AS channel,
    coalesce(outcomes.status, '*') AS status,
    count(*) AS key_count,
    sum(break_amount)::DECIMAL(28, 2) AS at_risk_amount,
    avg((outcomes.status = 'MATCHED')::INTEGER) AS match_rate
FROM outcomes JOIN keys USING (txn_id)
GROUP BY CUBE (first_month, prefix, outcomes.status)
HAVING count(*) > 0
