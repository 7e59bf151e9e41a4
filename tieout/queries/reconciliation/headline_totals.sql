SELECT
    coalesce(sum(break_amount), 0)::DECIMAL(28, 2) AS at_risk_amount,
    coalesce(sum(internal_amount) FILTER (status = 'MATCHED'), 0)::DECIMAL(28, 2)
        AS reconciled_amount,
    count(*) FILTER (status = 'MATCHED') AS matched_count,
    count(*) FILTER (status <> 'MATCHED') AS break_count,
    count(*) AS key_count
FROM outcomes
