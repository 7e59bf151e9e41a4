WITH calendar AS (
    SELECT
        unnest(generate_series(min(received_day), max(received_day), INTERVAL 1 DAY))::DATE AS day
    FROM typed_rows
),

spells AS (
    SELECT
        *, lead(run_date, 1, DATE 'infinity') OVER (PARTITION BY txn_id ORDER BY run_date) AS ends
    FROM past_outcomes
),

days AS (
    SELECT
        day AS run_date,
        count(*) FILTER (status <> 'MATCHED') AS break_count,
        sum(break_amount)::DECIMAL(28, 2) AS at_risk_amount
    FROM calendar JOIN spells ON day >= spells.run_date AND day < ends
    GROUP BY day
)

SELECT
    *,
    (at_risk_amount - lag(at_risk_amount) OVER in_time)::DECIMAL(28, 2) AS change_amount,
    coalesce(at_risk_amount > 1.10 * lag(at_risk_amount) OVER in_time, FALSE) AS alert
FROM days
WINDOW in_time AS (ORDER BY run_date)
