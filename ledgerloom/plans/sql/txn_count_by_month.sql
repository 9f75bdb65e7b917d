SELECT month, count(*) AS txn_count
FROM fifteen_field_lines
WHERE value IS NOT NULL AND month IS NOT NULL
GROUP BY month
