SELECT
    account,
    row_number() OVER statement AS line_no,
    date,
    entry_id,
    txn_id,
    signed_amount,
    (sum(signed_amount) OVER statement)::DECIMAL(28, 2) AS balance
FROM signed_legs
WINDOW statement AS (
    PARTITION BY account ORDER BY date, entry_id, txn_id, signed_amount ROWS UNBOUNDED PRECEDING
)
