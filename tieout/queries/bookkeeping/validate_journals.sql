SELECT
    journal_id,
    txn_id,
    verdict,
    coalesce(len(legs), 0) AS leg_count,
    if(verdict = 'OK', debits, NULL)::DECIMAL(28, 2) AS amount
FROM judged_journals
