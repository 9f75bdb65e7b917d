WITH in_order AS (
    SELECT *, row_number() OVER (ORDER BY block_timestamp, transaction_index, hash) AS place
    FROM payments
)
SELECT paid.hash, paid.from_address, paid.to_address AS via_address,
    paid.value::DECIMAL(38, 0) AS value, onward.hash AS onward_hash,
    onward.to_address AS onward_address, onward.value::DECIMAL(38, 0) AS onward_value,
    onward.block_timestamp - paid.block_timestamp AS seconds_held
FROM in_order AS paid
ASOF JOIN in_order AS onward ON paid.to_address = onward.from_address AND paid.place < onward.place
WHERE onward.to_address <> paid.from_address AND seconds_held <= 86400
    AND onward.value * 10 BETWEEN paid.value * 9 AND paid.value * 10
