SELECT
    account,
    currency,
    month,
    sum(if(date < month, signed_amount, 0))::DECIMAL(28, 2) AS opening,
    sum(if(date >= month AND side = 'debit', amount, 0))::DECIMAL(28, 2) AS debits,
    sum(if(date >= month AND side = 'credit', amount, 0))::DECIMAL(28, 2) AS credits,
    sum(signed_amount)::DECIMAL(28, 2) AS closing
FROM signed_legs
JOIN (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM legs) ON date <= last_day(month)
GROUP BY ALL
