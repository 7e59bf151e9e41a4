SELECT coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_amount, abs(net_amount) <= 0.01 AS is_balanced
FROM (SELECT sum(signed_amount) AS net FROM signed_legs GROUP BY account)
