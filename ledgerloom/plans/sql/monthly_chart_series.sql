SELECT result, strptime(month, '%m-%y')::DATE AS month_start, y,
    row_number() OVER (PARTITION BY result ORDER BY month_start)::INT AS row_no
FROM (
    SELECT 'numtransactions' AS result, month, txn_count::DOUBLE AS y FROM txn_count_by_month
    UNION ALL
    SELECT 'averagetransactions', month, avg_value FROM avg_value_by_month
    UNION ALL
    SELECT 'gasprice', month, avg_gas_price FROM avg_gas_price_by_month
    UNION ALL
    SELECT 'gasused', month, trunc(avg_gas) FROM avg_gas_by_month_for_contracts
)
