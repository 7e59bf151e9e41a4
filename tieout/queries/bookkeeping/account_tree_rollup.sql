WITH RECURSIVE subtrees AS (
    SELECT code AS top, code FROM gl_accounts
    UNION
    SELECT top, child.code FROM subtrees JOIN gl_accounts AS child ON parent_code = subtrees.code
)

SELECT
    top AS code,
    count(DISTINCT subtrees.code) AS subtree_size,
    coalesce(sum(signed_amount) FILTER (subtrees.code = top), 0)::DECIMAL(28, 2) AS own_net,
    count(signed_amount) AS leg_count,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS total_net
FROM subtrees LEFT JOIN signed_legs USING (code)
GROUP BY top
