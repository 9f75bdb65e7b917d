SELECT address, value, gas AS gas_used, strptime(month, '%m-%y')::DATE AS month_start,
    row_number() OVER (ORDER BY month_start, address)::INT AS row_no
FROM top_contracts_single_txn
