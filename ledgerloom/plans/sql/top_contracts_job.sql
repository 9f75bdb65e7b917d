SELECT * FROM top_contracts_by_value
