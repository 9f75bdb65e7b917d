SELECT 'numtransactions' AS result, 'monthly_activity_job' AS job, count(*) AS row_count,
    sum(txn_count)::DOUBLE AS measure_sum
FROM txn_count_by_month
UNION ALL
SELECT 'averagetransactions', 'monthly_activity_job', count(*), sum(avg_value)
FROM avg_value_by_month
UNION ALL
SELECT 'top10contracts', 'top_contracts_job', count(*), sum(total_value) FROM top_contracts_by_value
UNION ALL
SELECT 'activeminers', 'top_miners_job', count(*), sum(total_weight) FROM top_miners
UNION ALL
SELECT 'gasprice', 'gas_job', count(*), sum(avg_gas_price) FROM avg_gas_price_by_month
UNION ALL
SELECT 'gasused', 'gas_job', count(*), sum(avg_gas) FROM avg_gas_by_month_for_contracts
UNION ALL
SELECT 'top10gasused', 'gas_job', count(*), sum(value) FROM top_contracts_single_txn
UNION ALL
SELECT 'scamvalues', 'scam_job', count(*), sum(total_value) FROM top_scams_by_value
UNION ALL
SELECT 'scamsovertime', 'scam_job', count(*), sum(total_value) FROM scam_value_by_month
