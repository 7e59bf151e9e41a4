WITH months AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(received_day)), max(received_day), INTERVAL 1 MONTH)
    )::DATE AS month
    FROM typed_rows
),

moves AS (
    SELECT
        month,
        coalesce(arg_max(status, run_date) FILTER (run_date < month), 'NEW') AS from_status,
        arg_max(status, run_date) AS to_status,
        coalesce(arg_max(break_amount, run_date) FILTER (run_date < month), 0) AS opening,
        arg_max(break_amount, run_date) AS closing
    FROM months JOIN past_outcomes ON run_date <= last_day(month)
    GROUP BY month, txn_id
)

SELECT
    month,
    from_status,
    to_status,
    count(*) AS key_count,
    sum(opening)::DECIMAL(28, 2) AS opening_amount,
    sum(closing)::DECIMAL(28, 2) AS closing_amount
FROM moves
GROUP BY ALL
