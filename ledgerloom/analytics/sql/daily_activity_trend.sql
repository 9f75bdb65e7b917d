WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM transactions
),
first_days AS (
    SELECT min(day) AS first_day FROM transactions GROUP BY from_address
)
SELECT day, count(hash) AS txn_count, coalesce(sum(value), 0)::DECIMAL(38, 0) AS total_value,
    (SELECT count(*) FROM first_days WHERE first_day = day) AS new_senders,
    avg(count(hash)) OVER (ORDER BY day ROWS 6 PRECEDING) AS avg_count_7d,
    sum(count(hash)) OVER (ORDER BY day)::BIGINT AS cumulative_count
FROM calendar LEFT JOIN transactions USING (day)
GROUP BY day
