SELECT source, month_start, count(*) AS line_count, count(*) FILTER (delay > 1) AS late_count,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100]::INT AS p99_delay,
    max(delay)::INT AS max_delay, max(landed_on) AS complete_on
FROM (
    SELECT 'transactions' AS source, month_start, landed_on, landed_on - day AS delay
    FROM transactions
    UNION ALL
    SELECT 'blocks', month_start, landed_on, landed_on - day FROM blocks
)
GROUP BY source, month_start
