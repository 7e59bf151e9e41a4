-- The views of the books that the other statements build on.
WITH cells_checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(source = 'ledger' AND coalesce(entry_id, '') = '', 'entry_id', NULL),
            if(source = 'feed' AND coalesce(record_id, '') = '', 'record_id', NULL),
            if(txn_id <> '', NULL, 'txn_id'),
            if(
                regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL,
                NULL,
                'date'
            ),
            if(source = 'feed' OR account <> '', NULL, 'account'),
            if(source = 'feed' OR side IN ('debit', 'credit'), NULL, 'side'),
            if(
                regexp_full_match(amount, '[0-9]{1,15}(\.[0-9]{1,18})?')
                AND try_cast(amount AS DECIMAL(38, 18)) > 0,
                NULL,
                'amount'
            ),
            if(source = 'ledger' OR status IN ('settled', 'pending'), NULL, 'status')
        ) AS bad_fields
    FROM (
        SELECT 'ledger' AS source, * FROM ledger_entries
        UNION ALL BY NAME
        SELECT 'feed' AS source, * FROM bank_records
    )
),

typed_rows AS (
    SELECT
        * REPLACE (
            try_cast(date AS DATE) AS date,
            round(try_cast(amount AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) AS amount,
            coalesce(nullif(currency, ''), 'USD') AS currency
        ),
        received_at::DATE AS received_day
    FROM cells_checked
    WHERE bad_fields = ''
),

legs AS (SELECT * FROM typed_rows WHERE source = 'ledger'),

records AS (SELECT * FROM typed_rows WHERE source = 'feed'),

settlements AS (SELECT * FROM records WHERE status = 'settled'),

signed_legs AS (
    SELECT
        *,
        if(side = 'debit', amount, -amount) AS signed_amount,
        split_part(account, ':', 1) AS code
    FROM legs
),

transactions AS (
    SELECT
        txn_id,
        count(*) AS leg_count,
        sum(if(side = 'debit', amount, 0))::DECIMAL(28, 2) AS debits,
        sum(if(side = 'credit', amount, 0))::DECIMAL(28, 2) AS credits,
        min(date) AS posted_date,
        min(currency) AS currency,
        min(received_at) AS first_received_at
    FROM legs
    GROUP BY txn_id
),

feed_keys AS (
    SELECT
        txn_id,
        count(*) FILTER (status = 'settled') AS settled_count,
        (max(amount) FILTER (status = 'settled'))::DECIMAL(28, 2) AS settled_amount,
        min(date) FILTER (status = 'settled') AS settled_date
    FROM records
    GROUP BY txn_id
),

outcomes AS (
    SELECT
        txn_id,
        CASE
            WHEN debits IS NULL THEN 'EXCESS_CREDIT'
            WHEN settled_amount IS NULL THEN 'STUCK_UNSETTLED'
            WHEN feed_keys.settled_count >= 2 THEN 'DUPLICATE'
            WHEN settled_amount BETWEEN debits - 0.01 AND debits + 0.01 THEN 'MATCHED'
            ELSE 'AMOUNT_MISMATCH'
        END AS status,
        debits AS internal_amount,
        settled_amount,
        coalesce(feed_keys.settled_count, 0) AS settled_count,
        CASE
            WHEN status = 'MATCHED' THEN 0
            WHEN status = 'DUPLICATE' THEN settled_amount * (feed_keys.settled_count - 1)
            ELSE abs(coalesce(settled_amount, 0) - coalesce(debits, 0))
        END::DECIMAL(28, 2) AS break_amount
    FROM transactions FULL JOIN feed_keys USING (txn_id)
),

breaks AS (SELECT * FROM outcomes WHERE status <> 'MATCHED'),

-- Each key's outcome at the end of every day on which it received a row.
past_outcomes AS (
    SELECT
        run_date,
        txn_id,
        CASE
            WHEN internal_amount IS NULL THEN 'EXCESS_CREDIT'
            WHEN settled_amount IS NULL THEN 'STUCK_UNSETTLED'
            WHEN settled_count >= 2 THEN 'DUPLICATE'
            WHEN settled_amount - internal_amount BETWEEN -0.01 AND 0.01 THEN 'MATCHED'
            ELSE 'AMOUNT_MISMATCH'
        END AS status,
        internal_amount,
        settled_amount,
        settled_count,
        CASE
            WHEN status = 'MATCHED' THEN 0
            WHEN status = 'DUPLICATE' THEN settled_amount * (settled_count - 1)
            ELSE abs(coalesce(settled_amount, 0) - coalesce(internal_amount, 0))
        END::DECIMAL(28, 2) AS break_amount
    FROM (
        SELECT
            run_date,
            txn_id,
            (sum(if(side = 'debit', amount, 0)) FILTER (source = 'ledger'))::DECIMAL(28, 2)
                AS internal_amount,
            (max(amount) FILTER (status = 'settled'))::DECIMAL(28, 2) AS settled_amount,
            count(*) FILTER (status = 'settled') AS settled_count
        FROM (SELECT DISTINCT txn_id, received_day AS run_date FROM typed_rows)
        JOIN typed_rows USING (txn_id)
        WHERE received_day <= run_date
        GROUP BY run_date, txn_id
    )
),

stuck_keys AS (SELECT * FROM transactions ANTI JOIN settlements USING (txn_id)),

stray_keys AS (
    SELECT txn_id AS bank_txn_id, settled_amount
    FROM feed_keys ANTI JOIN legs USING (txn_id)
    WHERE settled_count > 0
),

summary_lines AS (
    SELECT
        position,
        break_type,
        count(txn_id) AS count,
        coalesce(sum(break_amount), 0)::DECIMAL(28, 2) AS amount
    FROM (
        VALUES
            (1, 'AMOUNT_MISMATCH'),
            (2, 'STUCK_UNSETTLED'),
            (3, 'DUPLICATE'),
            (4, 'EXCESS_CREDIT'),
            (5, 'TOTAL')
    ) AS lines (position, break_type)
    LEFT JOIN breaks ON break_type IN (status, 'TOTAL')
    GROUP BY ALL
),

judged_journals AS (
    SELECT
        *,
        coalesce(list_sum([leg.amount FOR leg IN legs IF leg.side = 'debit']), 0) AS debits,
        coalesce(list_sum([leg.amount FOR leg IN legs IF leg.side = 'credit']), 0) AS credits,
        len([
            1 FOR leg IN legs
            IF leg.entry_id <> '' AND leg.txn_id <> '' AND leg.account <> ''
                AND leg.date IS NOT NULL AND leg.side IN ('debit', 'credit') AND leg.amount > 0
        ]) AS complete_count,
        CASE
            WHEN coalesce(txn_id, '') = '' OR legs IS NULL THEN 'BAD_FIELD'
            WHEN complete_count < len(legs) THEN 'BAD_FIELD'
            WHEN len(legs) < 2 THEN 'TOO_FEW_LEGS'
            WHEN abs(debits - credits) > 0.01 THEN 'UNBALANCED'
            WHEN len([1 FOR leg IN legs IF leg.txn_id <> journals.txn_id]) > 0 THEN 'FOREIGN_LEGS'
            ELSE 'OK'
        END AS verdict
    FROM journals
),

usable_payments AS (
    SELECT *
    FROM payments
    WHERE txn_id <> '' AND date IS NOT NULL AND amount > 0
        AND debit_account <> '' AND credit_account <> '' AND debit_account <> credit_account
)
