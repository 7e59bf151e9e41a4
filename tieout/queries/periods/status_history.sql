WITH changes AS (
    SELECT *
    FROM past_outcomes
    QUALIFY (status, break_amount)
        IS DISTINCT FROM lag((status, break_amount)) OVER (PARTITION BY txn_id ORDER BY run_date)
)

SELECT
    txn_id,
    (row_number() OVER in_time)::INTEGER AS version,
    status,
    break_amount,
    run_date AS valid_from,
    lead(run_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY txn_id ORDER BY run_date)
