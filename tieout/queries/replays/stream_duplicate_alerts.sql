SELECT
    txn_id,
    row_number() OVER arrival AS settlement_no,
    record_id,
    amount,
    received_at,
    first_value(record_id) OVER arrival AS first_record_id
FROM settlements
WINDOW arrival AS (PARTITION BY txn_id ORDER BY received_at, record_id, amount)
QUALIFY settlement_no >= 2
