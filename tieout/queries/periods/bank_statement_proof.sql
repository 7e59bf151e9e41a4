WITH counted AS (
    SELECT *
    FROM bank_statements
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY link, currency, date ORDER BY received_at DESC, statement_id DESC
    ) = 1
),

carried AS (
    SELECT
        *,
        opening_balance - lag(closing_balance) OVER (PARTITION BY link, currency ORDER BY date) AS gap
    FROM counted
),

paid AS (
    SELECT split_part(record_id, '-', 1) AS link, currency, date, count(*) AS n, sum(amount) AS amount
    FROM (SELECT DISTINCT record_id, txn_id, date, amount, currency FROM settlements)
    GROUP BY ALL
)

SELECT
    link,
    currency,
    date,
    statement_id,
    opening_balance,
    closing_balance,
    coalesce(n, 0) AS record_count,
    coalesce(amount, 0)::DECIMAL(28, 2) AS settled_total,
    (closing_balance - settled_total - opening_balance)::DECIMAL(28, 2) AS difference,
    gap::DECIMAL(28, 2) AS carry_gap,
    CASE
        WHEN statement_id IS NULL THEN 'NO_STATEMENT'
        WHEN abs(difference) > 0.01 THEN 'OFF'
        WHEN abs(gap) > 0.01 THEN 'NOT_CARRIED'
        ELSE 'PROVED'
    END AS verdict
FROM carried FULL JOIN paid USING (link, currency, date)
