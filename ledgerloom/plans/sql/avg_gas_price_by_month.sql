SELECT month, sum(gas_price) / count(*) AS avg_gas_price
FROM fifteen_field_lines
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND month IS NOT NULL
GROUP BY month
