SELECT month, sum(gas) / count(*) AS avg_gas
FROM fifteen_field_lines JOIN contract_fields ON to_address = address
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND month IS NOT NULL
GROUP BY month
