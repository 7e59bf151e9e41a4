WITH shapes AS (
    SELECT txn_id, list_sort(list((account, side, amount, currency))) AS shape
    FROM legs
    GROUP BY txn_id
)

SELECT
    txn_id,
    lag(txn_id) OVER twins AS earlier_txn_id,
    (posted_date - lag(posted_date) OVER twins)::INTEGER AS days_apart,
    leg_count,
    debits AS amount
FROM transactions JOIN shapes USING (txn_id)
WINDOW twins AS (PARTITION BY shape ORDER BY posted_date, txn_id)
QUALIFY days_apart <= 3
