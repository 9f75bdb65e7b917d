SELECT check_name, line_count, line_count - count(reason) AS valid_count,
    count(*) FILTER (reason = 'null_line') AS null_lines,
    count(*) FILTER (reason = 'field_count') AS wrong_field_counts,
    count(*) FILTER (reason = 'bad_number') AS bad_numbers
FROM (
    SELECT unnest(['value', 'gas']) AS check_name, count(*) AS line_count FROM transaction_lines
    UNION ALL
    SELECT 'weight', count(*) FROM block_lines
)
LEFT JOIN rejected_lines USING (check_name)
WHERE line_count > 0
GROUP BY check_name, line_count
