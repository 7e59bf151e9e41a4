WITH days_between AS (
    SELECT
        *,
        least(posted_date, settled_date) AS earlier,
        greatest(posted_date, settled_date) AS later,
        unnest(range(earlier, later, INTERVAL 1 DAY))::DATE AS day
    FROM transactions JOIN feed_keys USING (txn_id)
)

SELECT
    day AS month_end,
    txn_id,
    if(posted_date < settled_date, 'IN_TRANSIT', 'PAID_AHEAD') AS kind,
    posted_date,
    settled_date,
    debits AS amount
FROM days_between
WHERE day = last_day(day)
