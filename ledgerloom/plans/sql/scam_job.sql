SELECT 'scamvalues' AS result, scam_id AS item, category, total_value FROM top_scams_by_value
UNION ALL
SELECT 'scamsovertime', month, category, total_value FROM scam_value_by_month
