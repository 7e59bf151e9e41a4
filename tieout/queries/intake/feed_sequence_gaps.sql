WITH sent AS (
    SELECT DISTINCT
        split_part(record_id, '-', 1) AS link, split_part(record_id, '-', 2)::BIGINT AS number
    FROM bank_records
    WHERE regexp_full_match(record_id, '[A-Za-z0-9]+-[0-9]{1,18}')
)

SELECT
    link,
    number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY link ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_count
FROM sent
QUALIFY missing_count > 0
