SELECT
    account,
    count(*) AS leg_count,
    sum(signed_amount)::DECIMAL(28, 2) AS net_amount,
    min(balance)::DECIMAL(28, 2) AS lowest,
    max(balance)::DECIMAL(28, 2) AS highest
FROM (
    SELECT *, sum(signed_amount) OVER (PARTITION BY account ORDER BY received_at) AS balance
    FROM signed_legs
)
GROUP BY account
