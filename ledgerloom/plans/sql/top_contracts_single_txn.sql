SELECT to_address AS address, value_number AS value, gas::DOUBLE AS gas, month
FROM (
    SELECT * RENAME (value AS integer_value)
    FROM fifteen_field_lines
    WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND month IS NOT NULL
        AND value_number IS NOT NULL AND to_address IN (SELECT address FROM contract_fields)
    QUALIFY row_number() OVER (
        PARTITION BY to_address ORDER BY block_timestamp, f[1], f[2], line) = 1
)
ORDER BY value_number DESC, coalesce(integer_value, value_number::HUGEINT) DESC, address
LIMIT 10
