SELECT
    record_id, txn_id, date, amount, status, currency, received_at,
    count(*) OVER (PARTITION BY record_id) AS row_count,
    min(received_at) OVER (PARTITION BY record_id) AS first_received_at
FROM records
QUALIFY 1 = row_number() OVER (
    PARTITION BY record_id
    ORDER BY
        status = 'pending', received_at DESC, date DESC, amount DESC, txn_id DESC, currency DESC
)
