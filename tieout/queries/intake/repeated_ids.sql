SELECT
    source,
    coalesce(entry_id, record_id) AS row_id,
    count(*) AS row_count,
    count(DISTINCT (txn_id, date, account, side, amount, status, currency)) AS variant_count,
    count(DISTINCT txn_id) AS txn_count,
    CASE WHEN txn_count > 1 THEN 'CLASH' WHEN variant_count > 1 THEN 'CHANGED' ELSE 'COPY' END
        AS kind
FROM typed_rows
GROUP BY source, row_id
HAVING count(*) > 1
