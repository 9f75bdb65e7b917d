SELECT address, month_start, count(*) AS txn_count, avg(gas) AS avg_gas, overall_avg_gas,
    avg(gas) / nullif(overall_avg_gas, 0) AS gas_ratio
FROM calls
JOIN (SELECT month_start, avg(gas) AS overall_avg_gas FROM calls GROUP BY ALL) USING (month_start)
WHERE address IN (SELECT address FROM top_contracts_gas_totals)
GROUP BY address, month_start, overall_avg_gas
