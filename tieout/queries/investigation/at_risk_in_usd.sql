WITH dated AS (
    SELECT txn_id, min(date) AS date, min(currency) AS currency
    FROM typed_rows
    WHERE source = 'ledger' OR txn_id NOT IN (SELECT txn_id FROM legs)
    GROUP BY txn_id
),

rated AS (
    SELECT
        *,
        if(currency = 'USD', 1, (
            SELECT arg_max(rates.usd_rate, rate_date)
            FROM fx_rates AS rates
            WHERE rates.currency = dated.currency AND rate_date <= date AND rates.usd_rate > 0
        ))::DECIMAL(12, 6) AS usd_rate
    FROM dated
)

SELECT
    txn_id, status, break_amount, date, currency, usd_rate,
    round(break_amount * usd_rate, 2)::DECIMAL(28, 2) AS usd_amount
FROM breaks JOIN rated USING (txn_id)
