SELECT address, coalesce(nullif(regexp_extract(input, '^0x[0-9a-fA-F]{8}'), ''), 'none') AS method,
    count(*) AS call_count, sum(gas)::DECIMAL(38, 0) AS total_gas, max(gas) AS max_gas,
    sum(gas) / nullif(sum(sum(gas)) OVER (PARTITION BY address), 0) AS gas_share
FROM calls
GROUP BY address, method
