WITH RECURSIVE touched AS (
    SELECT DISTINCT txn_id, account
    FROM signed_legs JOIN gl_accounts USING (code) SEMI JOIN breaks USING (txn_id)
    WHERE holder = 'customer'
),

reach AS (
    SELECT txn_id AS origin, txn_id FROM breaks
    UNION
    SELECT origin, there.txn_id
    FROM reach JOIN touched AS here USING (txn_id) JOIN touched AS there USING (account)
    WHERE origin < there.txn_id
)

SELECT
    txn_id,
    case_id,
    count(*) OVER (PARTITION BY case_id) AS case_size,
    (sum(break_amount) OVER (PARTITION BY case_id))::DECIMAL(28, 2) AS case_amount
FROM breaks JOIN (SELECT txn_id, min(origin) AS case_id FROM reach GROUP BY txn_id) USING (txn_id)
