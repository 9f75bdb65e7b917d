SELECT month_start,
    CASE WHEN is_token THEN 'token' WHEN is_collectible THEN 'collectible'
        WHEN deployments > 0 THEN 'other' ELSE 'unknown' END AS kind,
    count(DISTINCT address) AS active_contracts, count(*) AS txn_count,
    sum(value)::DECIMAL(38, 0) AS total_value, sum(gas)::DECIMAL(38, 0) AS total_gas
FROM transactions JOIN contract_registry ON to_address = address
GROUP BY month_start, kind
