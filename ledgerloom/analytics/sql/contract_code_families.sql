WITH codes AS (
    SELECT address, f[2] AS code
    FROM contract_fields SEMI JOIN contracts USING (address)
    WHERE len(f) >= 6
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY landed_on DESC, line DESC) = 1
),
received AS (
    SELECT to_address AS address, count(*) AS lines, sum(value) AS value
    FROM transactions
    GROUP BY to_address
)
SELECT min(address) AS family, count(*) AS contract_count, length(code)::INT AS code_length,
    coalesce(sum(lines), 0)::BIGINT AS txn_count,
    coalesce(sum(value), 0)::DECIMAL(38, 0) AS total_value
FROM codes LEFT JOIN received USING (address)
WHERE code NOT IN ('', '0x')
GROUP BY code
HAVING count(*) > 1
