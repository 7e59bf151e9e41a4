WITH balances AS (
    SELECT DISTINCT
        account,
        currency,
        date,
        sum(signed_amount) OVER (PARTITION BY account, currency ORDER BY date) AS owed
    FROM signed_legs JOIN gl_accounts USING (code)
    WHERE holder = 'customer'
),

overdrawn_days AS (
    SELECT
        *,
        (
            SELECT min(later.date)
            FROM balances AS later
            WHERE later.account = day.account AND later.currency = day.currency
                AND later.date > day.date AND later.owed <= 0
        ) AS cleared_on
    FROM balances AS day
    WHERE owed > 0
)

SELECT account, currency, min(date) AS overdrawn_on, cleared_on, max(owed)::DECIMAL(28, 2) AS peak
FROM overdrawn_days
GROUP BY account, currency, cleared_on
