SELECT day - age::INT AS window_start, count(*) AS txn_count, avg(gas_price) AS avg_gas_price,
    max(gas_price) AS max_gas_price
FROM (SELECT day, gas_price, unnest(range(7)) AS age FROM transactions WHERE landed_on - day <= 3)
GROUP BY window_start
