SELECT coalesce(year_month, year, 'all') AS period, coalesce(line_kind, 'all') AS kind,
    count(*) AS txn_count, count(DISTINCT from_address) AS sender_count,
    sum(value)::DECIMAL(38, 0) AS total_value, sum(fee)::DECIMAL(38, 0) AS total_fee
FROM (
    SELECT *, strftime(day, '%Y') AS year, strftime(day, '%Y-%m') AS year_month,
        CASE
            WHEN to_address = '' THEN 'creation'
            WHEN to_address IN (SELECT address FROM contracts) THEN 'contract_call'
            ELSE 'plain'
        END AS line_kind
    FROM transactions
)
GROUP BY ROLLUP (year, year_month), ROLLUP (line_kind)
HAVING count(*) > 0
