WITH days AS (
    SELECT from_address, day, count(*) AS txn_count, sum(value)::DECIMAL(38, 0) AS total_value
    FROM current_transactions
    GROUP BY from_address, day
)
SELECT later.*, (later.day - earlier.day)::INT AS days_since_last
FROM days AS later
ASOF JOIN days AS earlier ON later.from_address = earlier.from_address AND later.day > earlier.day
WHERE days_since_last >= 180
