SELECT
    txn_id,
    outcomes.status,
    coalesce(list(DISTINCT currency ORDER BY currency) FILTER (source = 'ledger'), [])
        AS ledger_currencies,
    coalesce(list(DISTINCT currency ORDER BY currency) FILTER (source = 'feed'), [])
        AS feed_currencies
FROM outcomes JOIN typed_rows USING (txn_id)
WHERE typed_rows.status IS DISTINCT FROM 'pending'
GROUP BY ALL
HAVING count(DISTINCT currency) > 1
