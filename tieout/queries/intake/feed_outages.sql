WITH arrivals AS (
    SELECT DISTINCT split_part(record_id, '-', 1) AS link, received_at
    FROM bank_records
    WHERE regexp_full_match(record_id, '[A-Za-z0-9]+-[0-9]{1,18}')
)

SELECT
    link,
    received_at AS last_heard_at,
    lead(received_at) OVER (PARTITION BY link ORDER BY received_at) AS heard_again_at,
    date_sub('hour', received_at, coalesce(heard_again_at, max(received_at) OVER ()))
        AS silent_hours
FROM arrivals
QUALIFY silent_hours >= 24
