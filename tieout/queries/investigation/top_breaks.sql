SELECT
    status,
    (row_number() OVER ranking)::INTEGER AS position,
    txn_id,
    break_amount,
    sum(break_amount) OVER ranking / nullif(sum(break_amount) OVER (PARTITION BY status), 0)
        AS covered_share
FROM breaks
WINDOW ranking AS (PARTITION BY status ORDER BY break_amount DESC, txn_id)
QUALIFY position <= 100
