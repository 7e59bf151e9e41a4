WITH figures AS (
    SELECT break_type AS name, amount FROM summary_lines
    UNION ALL
    SELECT 'MATCHED', coalesce(sum(internal_amount), 0) FROM outcomes WHERE status = 'MATCHED'
),

texts AS (
    SELECT name, format('{:,}', floor(amount)::HUGEINT) || right(amount::VARCHAR, 3) AS text
    FROM figures
)

SELECT
    position,
    break_type,
    -- The report's wording for each break type.
    CASE break_type
        WHEN 'AMOUNT_MISMATCH' THEN 'Bank settled a different amount than the ledger recorded.'
        WHEN 'STUCK_UNSETTLED' THEN 'Posted internally but never settled by the bank (pending).'
        WHEN 'DUPLICATE' THEN 'Same settlement posted more than once in the external feed.'
        WHEN 'EXCESS_CREDIT' THEN 'Money present externally with no matching internal transaction.'
    END AS description,
    count AS break_count,
    text AS amount_text,
    DATE '2026-06-30' AS run_date,
    (SELECT '$' || text FROM texts WHERE name = 'TOTAL') AS at_risk_text,
    (SELECT count(*) FROM outcomes WHERE status = 'MATCHED') AS matched_count,
    (SELECT '$' || text FROM texts WHERE name = 'MATCHED') AS reconciled_text,
    (SELECT count(*) FROM outcomes) AS key_count
FROM summary_lines JOIN texts ON name = break_type
