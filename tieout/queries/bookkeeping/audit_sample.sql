WITH line AS (
    SELECT
        txn_id,
        debits AS amount,
        (debits * 100)::HUGEINT AS cents,
        sum(cents) OVER (ORDER BY txn_id) - cents AS start
    FROM transactions
),

points AS (
    SELECT k, (2 * k - 1) * (SELECT sum(cents) FROM line) // 1000 AS cent
    FROM range(1, 501) AS numbers (k)
)

SELECT txn_id, amount, count(*)::INTEGER AS hit_count, min(k)::INTEGER AS first_hit
FROM line JOIN points ON cent >= start AND cent < start + cents
GROUP BY ALL
