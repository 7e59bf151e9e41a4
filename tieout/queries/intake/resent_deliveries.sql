SELECT
    delivery_id,
    branch,
    received_at,
    first_value(delivery_id) OVER copies AS first_delivery_id,
    first_value(branch) OVER copies AS first_branch
FROM deliveries
WHERE ledger_csv IS NOT NULL AND external_csv IS NOT NULL
    AND list_max([
        len(regexp_extract_all(text, '[^\r\n][^\n]*')) FOR text IN [ledger_csv, external_csv]
    ]) > 1
WINDOW copies AS (PARTITION BY ledger_csv, external_csv ORDER BY received_at, delivery_id)
QUALIFY delivery_id <> first_delivery_id
