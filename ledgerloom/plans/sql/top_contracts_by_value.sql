SELECT row_number() OVER (ORDER BY whole DESC, others - floor(others) DESC, address)::INT AS rank,
    address, integers + others AS total_value
FROM (
    SELECT to_address AS address, coalesce(sum(value), 0) AS integers,
        coalesce(sum(value_number) FILTER (value IS NULL), 0) AS others,
        integers + floor(others)::HUGEINT AS whole
    FROM fifteen_field_lines
    WHERE value_number IS NOT NULL AND to_address IN (SELECT address FROM contract_fields)
    GROUP BY to_address
)
QUALIFY rank <= 10
