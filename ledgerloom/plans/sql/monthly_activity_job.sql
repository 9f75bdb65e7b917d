SELECT month, txn_count, avg_value
FROM txn_count_by_month JOIN avg_value_by_month USING (month)
