SELECT * REPLACE (coalesce(nullif(currency, ''), 'USD') AS currency)
FROM (
    SELECT unnest(legs, recursive := TRUE)
    FROM journals
    WHERE journal_id IN (
        SELECT min(journal_id) FROM judged_journals WHERE verdict = 'OK' GROUP BY txn_id
    )
)
