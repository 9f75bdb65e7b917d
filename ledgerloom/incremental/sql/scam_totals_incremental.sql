SELECT known_month, category,
    sum(if(paid_month = known_month, value, 0))::DECIMAL(38, 0) AS from_new_transactions,
    sum(if(paid_month < known_month, value, 0))::DECIMAL(38, 0) AS from_new_listings,
    sum(sum(value)) OVER (PARTITION BY category ORDER BY known_month)::DECIMAL(38, 0)
        AS running_total
FROM (
    SELECT category, value, date_trunc('month', t.landed_on)::DATE AS paid_month,
        date_trunc('month', greatest(t.landed_on, l.landed_on))::DATE AS known_month
    FROM transactions AS t JOIN listings AS l ON to_address = address
)
GROUP BY known_month, category
