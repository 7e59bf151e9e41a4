WITH members AS (
    SELECT
        *,
        coalesce(nullif(upper(regexp_replace(txn_id, '[^A-Za-z0-9]', '', 'g')), ''), txn_id)
            AS family
    FROM outcomes
),

booked AS (
    SELECT
        family,
        count(*) AS key_count,
        arg_max(txn_id, internal_amount) AS booked_as,
        max(internal_amount) AS value
    FROM members
    GROUP BY family
    HAVING count(internal_amount) = 1
),

paid AS (
    SELECT family, count(*) AS payout_count, sum(amount) AS paid_amount
    FROM members JOIN (SELECT DISTINCT txn_id, record_id, amount FROM settlements) USING (txn_id)
    GROUP BY family
)

SELECT
    txn_id,
    status,
    break_amount,
    booked_as,
    CASE WHEN key_count > 1 THEN 'REKEYED' WHEN payout_count = 1 THEN 'RESENT' ELSE 'SPLIT' END
        AS reason
FROM members JOIN booked USING (family) JOIN paid USING (family)
WHERE status <> 'MATCHED' AND abs(paid_amount - value) <= 0.01
