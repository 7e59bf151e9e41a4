SELECT
    journal_id,
    txn_id,
    count(*) AS foreign_count,
    list(DISTINCT leg.txn_id ORDER BY leg.txn_id) AS foreign_ids
FROM (SELECT journal_id, txn_id, unnest(legs) AS leg FROM journals)
WHERE leg.txn_id IS NOT NULL AND leg.txn_id IS DISTINCT FROM txn_id
GROUP BY journal_id, txn_id
