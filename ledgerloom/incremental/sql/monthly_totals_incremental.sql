SELECT month_start, count(*) AS txn_count, sum(value)::DECIMAL(38, 0) AS total_value,
    sum(value) / count(*) AS avg_value,
    count(*) FILTER (landed_on > month_start + INTERVAL 1 MONTH) AS late_count,
    max(landed_on) AS last_landed_on
FROM fifteen_field_lines
WHERE value IS NOT NULL AND month_start IS NOT NULL
GROUP BY month_start
