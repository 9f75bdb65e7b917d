SELECT address, row_number() OVER by_value AS rank, txn_count, sender_count,
    total::DECIMAL(38, 0) AS total_value, last_call_on,
    sum(total) OVER by_value / nullif(sum(total) OVER (), 0) AS cumulative_share
FROM (
    SELECT address, count(hash) AS txn_count, count(DISTINCT from_address) AS sender_count,
        coalesce(sum(value), 0) AS total, max(day) AS last_call_on
    FROM contracts LEFT JOIN transactions ON to_address = address
    GROUP BY address
)
WINDOW by_value AS (ORDER BY total DESC, address)
