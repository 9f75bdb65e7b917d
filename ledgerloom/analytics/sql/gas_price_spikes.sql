WITH days AS (
    SELECT day, count(*) AS lines, sum(gas_price) AS prices FROM transactions GROUP BY day
),
recipients AS (
    SELECT day, to_address AS top_recipient
    FROM transactions
    GROUP BY day, to_address
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY sum(gas) DESC, to_address) = 1
)
SELECT today.day, today.lines AS txn_count, today.prices / today.lines AS avg_gas_price,
    sum(earlier.prices) / sum(earlier.lines) AS baseline, top_recipient
FROM days AS today
JOIN recipients USING (day)
JOIN days AS earlier ON earlier.day BETWEEN today.day - 30 AND today.day - 1
GROUP BY today.day, today.lines, today.prices, top_recipient
HAVING today.prices * sum(earlier.lines) > 2 * sum(earlier.prices) * today.lines
