SELECT month_start, n AS txn_count,
    prices[(10 * n + 99) // 100] AS p10, prices[(50 * n + 99) // 100] AS p50,
    prices[(90 * n + 99) // 100] AS p90, prices[(99 * n + 99) // 100] AS p99, weighted_price
FROM (
    SELECT month_start, count(*) AS n, list(gas_price ORDER BY gas_price) AS prices,
        sum(fee) / nullif(sum(gas), 0) AS weighted_price
    FROM transactions
    GROUP BY month_start
)
