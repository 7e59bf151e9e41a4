WITH ages AS (
    SELECT txn_id, (DATE '2026-06-30' - min(date))::INTEGER AS age FROM typed_rows GROUP BY txn_id
),

bands (age_band, youngest, oldest) AS (
    VALUES
        ('0-7', NULL, 7), ('8-30', 8, 30), ('31-60', 31, 60), ('61-90', 61, 90), ('91+', 91, NULL)
),

lines AS (
    SELECT
        unnest(['AMOUNT_MISMATCH', 'STUCK_UNSETTLED', 'DUPLICATE', 'EXCESS_CREDIT']) AS break_type,
        *
    FROM bands
)

SELECT
    break_type,
    age_band,
    count(age) AS break_count,
    coalesce(sum(break_amount), 0)::DECIMAL(28, 2) AS amount,
    max(age) AS oldest_days
FROM lines
LEFT JOIN (SELECT * FROM breaks JOIN ages USING (txn_id))
    ON status = break_type AND age BETWEEN coalesce(youngest, age) AND coalesce(oldest, age)
GROUP BY ALL
