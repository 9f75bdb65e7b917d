SELECT month_start, status, count(*) AS payment_count, sum(value)::DECIMAL(38, 0) AS total_value
FROM (
    SELECT hash, month_start, value, coalesce(
        first(l.status ORDER BY l.landed_on DESC, l.line DESC) FILTER (l.landed_on <= day),
        'not_yet_listed') AS status
    FROM payments JOIN listings AS l ON to_address = address
    GROUP BY hash, month_start, value
)
GROUP BY month_start, status
