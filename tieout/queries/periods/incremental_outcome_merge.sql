SELECT *
FROM outcomes
JOIN (
    SELECT
        txn_id,
        date_trunc('month', min(received_day))::DATE AS first_batch,
        date_trunc('month', max(received_day))::DATE AS last_batch
    FROM typed_rows
    GROUP BY txn_id
) USING (txn_id)
