SELECT strptime(month, '%m-%y')::DATE AS month_start, split_part(category, ':', 1) AS category,
    total_value
FROM scam_value_by_month
