SELECT
    source,
    received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) FILTER (bad_fields <> '') AS invalid_count,
    count(*) FILTER (copy_no > 1) AS repeat_count,
    count(*) FILTER (bad_fields = '' AND received_at::DATE - try_cast(date AS DATE) > 3)
        AS late_count
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                source, entry_id, record_id, txn_id, date, account, side, amount, status, currency
            ORDER BY received_at
        ) AS copy_no
    FROM cells_checked
)
GROUP BY ALL
