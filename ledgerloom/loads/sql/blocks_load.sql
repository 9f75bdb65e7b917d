SELECT block_hash, block_number, parent_hash, miner, weight, gas_limit, gas_used, block_timestamp,
    transaction_count, base_fee, line_count
FROM current_blocks
