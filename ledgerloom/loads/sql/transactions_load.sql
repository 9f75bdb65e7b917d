SELECT hash, nonce, block_hash, block_number, transaction_index, from_address,
    nullif(to_address, '') AS to_address, value::DECIMAL(38, 0) AS value, gas, gas_price, input,
    block_timestamp, max_fee, max_priority_fee, transaction_type, month_start
FROM transactions
