WITH counted AS (
    SELECT to_address AS address, value, min(landed_on) AS reached_on
    FROM payment_lines
    GROUP BY line, to_address, value
),
totals AS (
    SELECT address, reached_on, (sum(value) OVER so_far)::DECIMAL(38, 0) AS total_value,
        count(*) OVER so_far AS payment_count
    FROM counted
    WINDOW so_far AS (PARTITION BY address ORDER BY reached_on)
)
SELECT * FROM totals
WHERE total_value >= 100000000000000000000
QUALIFY row_number() OVER (PARTITION BY address ORDER BY reached_on) = 1
