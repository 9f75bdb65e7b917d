WITH gaps AS (
    SELECT from_address, block_timestamp, value, block_timestamp
        - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS gap
    FROM transactions
),
sessions AS (
    SELECT *, count(*) FILTER (gap > 86400)
        OVER (PARTITION BY from_address ORDER BY block_timestamp) AS session
    FROM gaps
)
SELECT from_address, min(block_timestamp) AS first_timestamp,
    max(block_timestamp) AS last_timestamp, count(*) AS txn_count,
    sum(value)::DECIMAL(38, 0) AS total_value
FROM sessions
GROUP BY from_address, session
HAVING count(*) >= 3
