SELECT row_number() OVER (ORDER BY sum(value) DESC, address)::INT AS rank, address,
    count(*) AS txn_count, sum(value)::DECIMAL(38, 0) AS total_value,
    sum(gas)::DECIMAL(38, 0) AS total_gas, avg(gas) AS avg_gas,
    sum(fee)::DECIMAL(38, 0) AS total_fee
FROM calls
GROUP BY address
QUALIFY rank <= 10
