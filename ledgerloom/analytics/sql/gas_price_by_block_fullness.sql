SELECT b.month_start, least(10 * gas_used // gas_limit, 9)::INT AS band,
    count(DISTINCT block_hash) AS block_count, count(hash) AS txn_count,
    avg(gas_price) AS avg_gas_price
FROM current_blocks AS b LEFT JOIN current_transactions USING (block_hash)
WHERE gas_limit > 0
GROUP BY ALL
