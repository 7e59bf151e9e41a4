WITH groups AS (
    SELECT
        date_trunc('month', posted_date)::DATE AS month,
        currency,
        count(*) AS txn_count,
        count(settled_date) AS settled_txn_count,
        list_sort(list((settled_date - posted_date)::INTEGER) FILTER (settled_count > 0)) AS lags
    FROM transactions LEFT JOIN feed_keys USING (txn_id)
    GROUP BY ALL
)

SELECT
    * EXCLUDE (lags),
    list_avg(lags) AS mean_days,
    lags[(50 * len(lags) + 99) // 100] AS p50_days,
    lags[(90 * len(lags) + 99) // 100] AS p90_days,
    lags[(99 * len(lags) + 99) // 100] AS p99_days,
    lags[-1] AS max_days
FROM groups
