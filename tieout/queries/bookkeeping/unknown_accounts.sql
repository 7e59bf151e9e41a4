SELECT
    account,
    code,
    count(*) AS leg_count,
    count(DISTINCT txn_id) AS txn_count,
    sum(signed_amount)::DECIMAL(28, 2) AS net_amount,
    min(date) AS first_date,
    max(date) AS last_date
FROM signed_legs ANTI JOIN gl_accounts USING (code)
GROUP BY ALL
