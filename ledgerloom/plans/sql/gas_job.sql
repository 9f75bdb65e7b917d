SELECT 'gasprice' AS result, month AS item, month, avg_gas_price AS average,
    NULL::DOUBLE AS value, NULL::DOUBLE AS gas
FROM avg_gas_price_by_month
UNION ALL
SELECT 'gasused', month, month, avg_gas, NULL, NULL FROM avg_gas_by_month_for_contracts
UNION ALL
SELECT 'top10gasused', address, month, NULL, value, gas FROM top_contracts_single_txn
