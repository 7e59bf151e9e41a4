WITH amounts AS (
    SELECT source, nullif(currency, '') AS given, try_cast(amount AS DECIMAL(38, 18)) AS written
    FROM cells_checked
    WHERE bad_fields = ''
)

SELECT
    source,
    coalesce(given, 'USD') AS currency,
    count(*) AS row_count,
    count(*) FILTER (given IS NULL) AS defaulted_count,
    count(*) FILTER (round(written, 2) <> written) AS rounded_count,
    count(*) FILTER (round(written, 2) = 0) AS zeroed_count,
    sum(round(written, 2))::DECIMAL(28, 2) AS rounded_total,
    sum(round(written, 2)::DECIMAL(38, 18) - written) AS residue
FROM amounts
GROUP BY ALL
