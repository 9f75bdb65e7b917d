SELECT DISTINCT ON (line) hash, block_hash, from_address, to_address,
    value::DECIMAL(38, 0) AS value, gas, gas_price, block_timestamp
FROM transactions
