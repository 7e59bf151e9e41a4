SELECT row_number() OVER (ORDER BY status, txn_id) AS position, * FROM outcomes
