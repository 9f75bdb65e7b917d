SELECT month_start, count(*) AS recipients, sum(income)::DECIMAL(38, 0) AS total_value,
    1 - sum(2 * income_so_far - income)::DOUBLE / sum(income) / count(*) AS gini,
    sum(income) FILTER (n - place < ceil(n / 100)) / sum(income) AS top_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS n,
        row_number() OVER poorest_first AS place, sum(income) OVER poorest_first AS income_so_far
    FROM (SELECT month_start, to_address, sum(value) AS income FROM payments GROUP BY ALL)
    WINDOW poorest_first AS (PARTITION BY month_start ORDER BY income, to_address)
)
GROUP BY month_start
