WITH balances AS (
    SELECT code, currency, month_end, sum(signed_amount)::DECIMAL(28, 2) AS balance
    FROM signed_legs
    JOIN (
        SELECT last_day(month::DATE) AS month_end
        FROM range(DATE '0001-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS calendar (month)
    ) ON date <= month_end
    WHERE currency <> 'USD'
    GROUP BY ALL
),

rated AS (
    SELECT
        *,
        (
            SELECT arg_max(rates.usd_rate, rate_date)
            FROM fx_rates AS rates
            WHERE rates.currency = balances.currency
                AND rate_date <= month_end AND rates.usd_rate > 0
        ) AS usd_rate
    FROM balances
)

SELECT
    *,
    round(balance * usd_rate, 2)::DECIMAL(28, 2) AS usd_balance,
    CASE
        WHEN coalesce(lag(balance) OVER in_time, 0) = 0 THEN 0
        ELSE round(lag(balance) OVER in_time * usd_rate, 2) - lag(usd_balance) OVER in_time
    END::DECIMAL(28, 2) AS revaluation
FROM rated
WINDOW in_time AS (PARTITION BY code, currency ORDER BY month_end)
