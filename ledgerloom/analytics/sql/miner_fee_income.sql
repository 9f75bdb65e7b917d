SELECT miner, b.month_start, count(DISTINCT block_hash) AS block_count,
    count(*) FILTER (hash IS NULL) AS empty_blocks, count(hash) AS txn_count,
    coalesce(sum(fee), 0)::DECIMAL(38, 0) AS total_fee
FROM current_blocks AS b LEFT JOIN current_transactions USING (block_hash)
GROUP BY miner, b.month_start
