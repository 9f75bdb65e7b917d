SELECT month, category, sum(value)::DECIMAL(38, 0) AS total_value
FROM fifteen_field_lines JOIN plain_listings ON to_address = address
WHERE value IS NOT NULL AND month IS NOT NULL
GROUP BY month, category
