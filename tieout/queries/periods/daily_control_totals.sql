SELECT
    *,
    (sum(debits - credits) OVER so_far)::DECIMAL(28, 2) AS running_imbalance,
    (sum(debits - settled) OVER so_far)::DECIMAL(28, 2) AS running_unsettled
FROM (
    SELECT
        currency,
        date,
        sum(if(side = 'debit', amount, 0))::DECIMAL(28, 2) AS debits,
        sum(if(side = 'credit', amount, 0))::DECIMAL(28, 2) AS credits,
        sum(if(status = 'settled', amount, 0))::DECIMAL(28, 2) AS settled,
        sum(if(status = 'pending', amount, 0))::DECIMAL(28, 2) AS pending
    FROM typed_rows
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY currency ORDER BY date)
