SELECT rank, address, txn_count, total_value FROM top_contracts_gas_totals
