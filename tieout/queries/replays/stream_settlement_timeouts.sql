SELECT txn_id, first_received_at + INTERVAL 168 HOUR AS due_at, settled_at
FROM transactions
LEFT JOIN (SELECT txn_id, min(received_at) AS settled_at FROM settlements GROUP BY txn_id)
    USING (txn_id)
WHERE (settled_at IS NULL OR settled_at > due_at)
    AND due_at < (SELECT max(received_at) FROM typed_rows)
