SELECT
    month,
    account,
    count(*) FILTER (late) AS late_count,
    sum(if(late, 0, signed_amount))::DECIMAL(28, 2) AS net_at_close,
    sum(if(late, signed_amount, 0))::DECIMAL(28, 2) AS late_net,
    sum(signed_amount)::DECIMAL(28, 2) AS restated_net
FROM (
    SELECT
        *,
        date_trunc('month', date)::DATE AS month,
        received_at >= month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS late
    FROM signed_legs
)
GROUP BY ALL
HAVING bool_or(late)
