SELECT month, sum(value) / count(*) AS avg_value
FROM fifteen_field_lines
WHERE value IS NOT NULL AND month IS NOT NULL
GROUP BY month
