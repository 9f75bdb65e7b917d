SELECT 'top10contracts' AS result, address AS item, NULL::VARCHAR AS category, total_value AS total
FROM top_contracts_by_value
UNION ALL
SELECT 'activeminers', miner, NULL, total_weight FROM top_miners
UNION ALL
SELECT 'scamvalues', scam_id, category, total_value::DOUBLE FROM top_scams_by_value
