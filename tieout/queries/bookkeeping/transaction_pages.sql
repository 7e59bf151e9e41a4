WITH lines AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY txn_id ORDER BY entry_id, date, account, side, amount, currency
        ) AS line
    FROM legs
)

SELECT
    txn_id,
    (line + 99) // 100 AS page_no,
    count(*) OVER (PARTITION BY txn_id) AS page_count,
    list(struct_pack(entry_id, txn_id, date, account, side, amount, currency) ORDER BY line) AS legs
FROM lines
GROUP BY txn_id, page_no
