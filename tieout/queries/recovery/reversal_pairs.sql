WITH shapes AS (
    SELECT
        txn_id,
        min(date) AS date,
        sum(if(side = 'debit', amount, 0))::DECIMAL(28, 2) AS debits,
        list_sort(list((account, side = 'debit', amount, currency))) AS shape,
        list_sort(list((account, side = 'credit', amount, currency))) AS mirrored
    FROM legs
    GROUP BY txn_id
)

SELECT
    reversal.txn_id,
    original.txn_id AS original_txn_id,
    (reversal.date - original.date)::INTEGER AS days_apart,
    original.debits AS amount
FROM shapes AS reversal JOIN shapes AS original ON reversal.mirrored = original.shape
WHERE (original.date, original.txn_id) < (reversal.date, reversal.txn_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY reversal.txn_id ORDER BY original.date DESC, original.txn_id DESC
)
