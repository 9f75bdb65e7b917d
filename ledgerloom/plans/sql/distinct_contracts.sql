SELECT address, count(*) AS listings FROM contract_fields GROUP BY address
