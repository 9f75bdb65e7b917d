WITH ranked AS (
    SELECT month_start, address, sum(value) AS total_value,
        row_number() OVER (PARTITION BY month_start ORDER BY sum(value) DESC, address) AS rank,
        sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY month_start), 0) AS share
    FROM calls
    GROUP BY month_start, address
)
SELECT now.month_start, now.rank::INT AS rank, now.address,
    now.total_value::DECIMAL(38, 0) AS total_value, now.share, earlier.rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.address = now.address AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.rank <= 10
