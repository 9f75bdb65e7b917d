WITH complete AS (
    SELECT *, try_cast(regexp_extract(f[-1], '[+-]?[0-9]+') AS BIGINT) AS block_number
    FROM contract_fields
    WHERE len(f) >= 6 AND f[-3] IN ('True', 'False') AND f[-2] IN ('True', 'False')
        AND regexp_full_match(f[-1], '[[:space:]]*[+-]?0*[0-9]{1,15}[[:space:]]*')
),
latest AS (
    SELECT *, count(DISTINCT block_number) OVER (PARTITION BY address) AS deployments
    FROM complete
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_number DESC, line DESC) = 1
)
SELECT address, line_count, coalesce(deployments, 0) AS deployments, block_number,
    f[-3] = 'True' AS is_token, f[-2] = 'True' AS is_collectible,
    len(list_filter(f[3:-4], lambda method: method <> ''))::INT AS method_count
FROM contracts
JOIN (SELECT address, count(*) AS line_count FROM contract_fields GROUP BY address) USING (address)
LEFT JOIN latest USING (address)
