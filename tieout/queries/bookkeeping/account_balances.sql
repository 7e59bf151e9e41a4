SELECT account, sum(signed_amount)::DECIMAL(28, 2) AS net_amount FROM signed_legs GROUP BY account
