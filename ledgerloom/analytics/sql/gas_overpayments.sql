SELECT hash, block_hash, gas_price, block_median,
    (gas::HUGEINT * (gas_price - block_median))::DECIMAL(38, 0) AS excess_fee
FROM current_transactions
JOIN (
    SELECT block_hash, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS block_median
    FROM current_transactions
    GROUP BY block_hash
    HAVING count(*) >= 5
) USING (block_hash)
WHERE gas_price > 3 * block_median
