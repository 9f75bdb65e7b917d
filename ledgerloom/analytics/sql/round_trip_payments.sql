SELECT there.hash, there.from_address, there.to_address, there.value::DECIMAL(38, 0) AS value,
    back.hash AS return_hash, back.block_timestamp - there.block_timestamp AS seconds_between
FROM payments AS there
JOIN payments AS back
    ON back.from_address = there.to_address AND back.to_address = there.from_address
    AND back.value = there.value
WHERE seconds_between <= 604800
    AND (back.block_timestamp, back.transaction_index, back.hash)
        > (there.block_timestamp, there.transaction_index, there.hash)
QUALIFY row_number() OVER (
    PARTITION BY there.hash ORDER BY back.block_timestamp, back.transaction_index, back.hash) = 1
