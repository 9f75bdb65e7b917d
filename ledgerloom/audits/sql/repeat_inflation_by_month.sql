SELECT month_start, count(*) AS line_count, sum(value)::DECIMAL(38, 0) AS line_value,
    count(*) - count(DISTINCT line) AS repeat_count,
    count(DISTINCT line) - count(*) FILTER (is_current) AS superseded_count,
    count(*) FILTER (is_current) AS current_count,
    sum(if(is_current, value, 0))::DECIMAL(38, 0) AS current_value
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY hash ORDER BY landed_on DESC, line DESC) = 1 AS is_current
    FROM transactions
)
GROUP BY month_start
