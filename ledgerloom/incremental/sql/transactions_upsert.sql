SELECT hash, block_hash, block_number, from_address, to_address, value::DECIMAL(38, 0) AS value,
    gas_price, block_timestamp, first_landed_on, landed_on AS last_landed_on
FROM current_transactions
JOIN (SELECT hash, min(landed_on) AS first_landed_on FROM transactions GROUP BY hash) USING (hash)
