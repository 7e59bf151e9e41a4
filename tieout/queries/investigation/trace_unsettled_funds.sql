WITH RECURSIVE postings AS (
    SELECT txn_id, account, side, posted_date
    FROM signed_legs JOIN gl_accounts USING (code) JOIN transactions USING (txn_id)
    WHERE holder = 'customer'
),

exposures AS (
    SELECT account, posted_date AS day, TRUE AS direct
    FROM postings SEMI JOIN stuck_keys USING (txn_id)
    WHERE side = 'credit'
    UNION
    SELECT credit.account, credit.posted_date, FALSE
    FROM exposures JOIN postings AS debit USING (account) JOIN postings AS credit USING (txn_id)
    WHERE debit.side = 'debit' AND credit.side = 'credit' AND debit.posted_date >= day
)

SELECT account, min(day) AS exposed_on, min(day) FILTER (direct) AS direct_on
FROM exposures
GROUP BY account
